"""Gold reports over the wide table: the merchant filter, age-and-salary bands, summaries.

Each report is a band of age and salary bounds (all inclusive). Instead of one filter and
one pass over the wide table per report, rows are tagged with their band in a single
``CASE`` expression; the bands do not overlap in age, so a row belongs to at most one
report. Writing the tagged rows partitioned by ``report`` yields one folder per report in
a single job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.functions.expressions import stable_mean, stable_sum
from lakeshelf.operators.modeling import WIDE_FIELDS
from lakeshelf.workspace import written


@dataclass(frozen=True)
class Band:
    report: int
    age_low: int
    age_high: int
    salary_low: float
    salary_high: float

    def contains(self):
        return F.col("age").between(self.age_low, self.age_high) & F.col("salary").between(
            self.salary_low, self.salary_high
        )


# The three report bands (report, age range, salary range), bounds inclusive.
BANDS = (
    Band(1, 30, 39, 1000, 5000),
    Band(2, 40, 49, 2500, 7000),
    Band(3, 50, 60, 3500, 10000),
)

REPORT_FIELDS = ("report",) + WIDE_FIELDS

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("report", T.IntegerType()),
        T.StructField("person_id", T.StringType()),
        T.StructField("person_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("risk_weighted", T.DoubleType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_date", T.StringType()),
    ]
)


def report_base(wide: DataFrame, merchant: str, min_amount: float = 500.0) -> DataFrame:
    """Rows shared by every report: amount above ``min_amount`` at one merchant by exact name."""
    return wide.filter((F.col("amount") > F.lit(min_amount)) & (F.col("company_name") == F.lit(merchant)))


def band_of(bands: tuple[Band, ...] = BANDS):
    """The report number of the first band containing the row, else null."""
    expr = None
    for b in bands:
        expr = F.when(b.contains(), F.lit(b.report)) if expr is None else expr.when(b.contains(), F.lit(b.report))
    return expr.cast("int")


def band_reports(base: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """Rows of the base tagged with their report; rows in no band are dropped."""
    return (
        base.withColumn("report", band_of(bands))
        .filter(F.col("report").isNotNull())
        .select(*REPORT_FIELDS)
    )


def band_summary(spark: SparkSession, reports: DataFrame, bands: tuple[Band, ...] = BANDS) -> DataFrame:
    """Per report: rows, distinct people, total amount and mean weighted risk.

    Totals and means are order-independent (see ``stable_sum``).

    Every report appears, with zero counts and null statistics when it has no row. The
    band list is a fixed three-row relation; the aggregate has one row per band.
    """
    agg = reports.groupBy("report").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("person_id").alias("persons"),
        stable_sum("amount").alias("amount_sum"),
        stable_mean("risk_weighted", 9).alias("risk_avg"),
    )
    all_bands = spark.createDataFrame([(b.report,) for b in bands], "report int")
    return all_bands.join(F.broadcast(agg), "report", "left").select(
        "report",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("persons", F.lit(0)).cast("bigint").alias("persons"),
        "amount_sum",
        "risk_avg",
    )


def orphan_transactions(
    transactions: DataFrame, persons: DataFrame, companies: DataFrame, risk: DataFrame
) -> DataFrame:
    """Transactions that reach no wide-table row, with the first missing partner.

    ``reason`` is ``no_person``, else ``no_company``, else ``no_risk``. The keys of persons
    and risk are written as one table and those of merchants as another, each key once, so no
    version multiplies fact rows and adaptive execution can split hot payers and merchants.
    """
    known = persons.select(F.col("person_id").alias("_pk"), F.lit(1).alias("p"), F.lit(0).alias("r"))
    rated = risk.select(F.col("client_id").alias("_pk"), F.lit(0).alias("p"), F.lit(1).alias("r"))
    payers = known.unionByName(rated).groupBy("_pk").agg(
        F.when(F.max("p") == 1, True).alias("_has_p"), F.when(F.max("r") == 1, True).alias("_has_r")
    )
    merchants = companies.select(F.col("company_id").alias("_ck"), F.lit(True).alias("_has_c")).distinct()
    flagged = transactions.join(
        written(merchants, "merchant-keys"), F.col("company_id") == F.col("_ck"), "left"
    ).join(written(payers, "payer-keys"), F.col("person_id") == F.col("_pk"), "left")
    reason = (
        F.when(F.col("_has_p").isNull(), F.lit("no_person"))
        .when(F.col("_has_c").isNull(), F.lit("no_company"))
        .when(F.col("_has_r").isNull(), F.lit("no_risk"))
    )
    return (
        flagged.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("person_id", "company_id", "amount", "txn_date", "reason")
    )

"""Keeping the band reports current as document files arrive day by day.

A report row appears as soon as all of its parts are known: the transaction, a version of its
payer and a version of its merchant's name. The file day that adds it is therefore the latest of
the days on which these first came. That lets one pass bring the reports up to date for any number
of new file days, and still say what each of them added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.modeling import COMPANY_FIELDS, PERSON_FIELDS, lift_nested, star_join
from lakeshelf.operators.quality import STRICT
from lakeshelf.operators.reports import BANDS, REPORT_SCHEMA, band_reports, report_base
from lakeshelf.plans.banking import REPORT_MERCHANT
from lakeshelf.plans.medallion import add_source_day, silver_risk, silver_transactions
from lakeshelf.sources.readers import read_table
from lakeshelf.workspace import new_workspace, path_exists, written

LOG = "file_day string, report int, rows_added bigint, amount_added double"


def dated_report_rows(docs: DataFrame, risk: DataFrame, merchant: str) -> DataFrame:
    """The strict band-report rows of one merchant with ``file_day``, the day that adds each."""
    dated = add_source_day(docs)
    flat = lift_nested(dated, keep=("file_day",))
    persons = STRICT.person.apply(flat).groupBy(*PERSON_FIELDS).agg(F.min("file_day").alias("payer_day"))
    companies = (
        STRICT.company.apply(flat).where(F.col("company_name") == merchant)
        .groupBy(*COMPANY_FIELDS).agg(F.min("file_day").alias("merchant_day"))
    )
    # The wide table has no column for the days, so each goes through the join inside another one.
    fact = silver_transactions(dated, STRICT, keep=("file_day",)).withColumn(
        "txn_date", F.struct("txn_date", "file_day")
    )
    payers = persons.withColumn("person_name", F.struct("person_name", "payer_day")).select(*PERSON_FIELDS)
    named = written(companies, "merchant-days")
    merchants = named.select("company_id", "company_name")
    wide = star_join(fact.drop("file_day"), payers, merchants, silver_risk(risk, STRICT))
    rows = band_reports(report_base(wide, merchant))
    days = named.select(F.col("company_id").alias("named_id"), "merchant_day")
    return rows.join(days, F.col("company_id") == F.col("named_id")).select(
        *[
            F.col(f"{c}.{c}").alias(c) if c in ("person_name", "txn_date") else F.col(c)
            for c in REPORT_SCHEMA.names
        ],
        F.greatest("txn_date.file_day", "person_name.payer_day", "merchant_day").alias("file_day"),
    )


def refresh_reports(spark: SparkSession, docs: DataFrame, risk: DataFrame, root: str, merchant: str) -> DataFrame:
    """Add what new file days bring to the reports below ``root``; return the log of all days.

    The log names the days that are done. A run works on the days after them and writes its rows
    before its log, both under the last day it covers, so that one that stopped in between is
    simply repeated. Without new files nothing is added.
    """
    days = add_source_day(docs).select("file_day").distinct()
    log, reports = f"{root}/log", f"{root}/reports"
    if path_exists(spark, log):
        last = spark.read.schema(LOG).parquet(log).agg(F.max("file_day")).head()[0]
        days = days.where(F.col("file_day") > last)
    days = written(days, "new-file-days")
    newest = days.agg(F.max("file_day")).head()[0]
    if newest is not None:
        added = dated_report_rows(docs, risk, merchant).join(days, "file_day", "left_semi")
        added.write.mode("overwrite").partitionBy("report").parquet(f"{reports}/upto={newest}")
        rows = spark.read.schema(added.schema).parquet(f"{reports}/upto={newest}")
        sums = rows.groupBy("file_day", "report").agg(F.count("*").alias("n"), F.sum("amount").alias("total"))
        every = days.withColumn("report", F.explode(F.array(*[F.lit(band.report) for band in BANDS])))
        every.join(sums, ["file_day", "report"], "left").select(
            "file_day", "report", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_added"),
            F.round(F.coalesce("total", F.lit(0.0)), 6).alias("amount_added"),
        ).write.mode("overwrite").parquet(f"{log}/upto={newest}")
    return spark.read.schema(LOG).parquet(log).select("file_day", "report", "rows_added", "amount_added")


def current_reports(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the reports below ``root``."""
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/reports").select(*REPORT_SCHEMA.names)


def gold_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the band reports up to date with all document files; what each file day added."""
    docs, risk = (read_table(spark, data_dir, name) for name in ("bank_docs", "credit_risk"))
    return refresh_reports(spark, docs, risk, new_workspace(spark, "gold-refresh"), REPORT_MERCHANT)

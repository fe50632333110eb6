"""The bronze → silver → gold banking pipeline.

1. **Bronze**: raw documents and risk rows are landed unchanged.
2. **Silver**: the landed data is read under declared schemas and split into four entity
   tables (transactions, persons, companies, risk) that pass a quality profile. Each is
   written as Snappy Parquet, which cuts the lineage: later stages read the silver files,
   not the bronze parse, and a lost executor recomputes from silver only.
3. **Gold**: silver is read back, the weighted risk is computed natively, the star is
   joined, and rows for one merchant are tagged with their age-and-salary band and written
   partitioned by report (one folder per report) in a single job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.modeling import (
    COMPANY_FIELDS,
    PERSON_FIELDS,
    extract_fact,
    lift_nested,
    star_join,
)
from lakeshelf.operators.quality import STRICT, Profile
from lakeshelf.operators.reports import REPORT_FIELDS, REPORT_SCHEMA, band_reports, report_base
from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_delimited, read_json_lines, read_parquet
from lakeshelf.sources.writers import NULL_TEXT, land_raw, write_delimited, write_parquet
from lakeshelf.workspace import written


@dataclass(frozen=True)
class Silver:
    """Paths of the four silver tables."""

    transactions: str
    persons: str
    companies: str
    risk: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        return (
            read_parquet(spark, self.transactions, schemas.SILVER_TRANSACTION),
            read_parquet(spark, self.persons, schemas.PERSON_STRUCT),
            read_parquet(spark, self.companies, schemas.COMPANY_STRUCT),
            read_parquet(spark, self.risk, schemas.RISK),
        )


def read_bronze_documents(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed documents under the declared nested schema."""
    if fmt == "json":
        return read_json_lines(spark, path, schemas.LANDED_DOCUMENT)
    return read_parquet(spark, path, schemas.LANDED_DOCUMENT)


def read_bronze_risk(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed risk rows under the declared schema."""
    if fmt == "csv":
        return read_delimited(spark, path, schema=schemas.RISK, sep=",", null_value=NULL_TEXT)
    return read_parquet(spark, path, schemas.RISK)


def silver_transactions(docs: DataFrame, profile: Profile = STRICT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Document transactions passing the profile's transaction rules, repeats kept."""
    return profile.transaction.apply(extract_fact(docs, keep))


def silver_persons(docs: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Distinct person tuples passing the profile's person rules."""
    flat = lift_nested(docs, keep=()).select(*PERSON_FIELDS)
    return profile.person.apply(flat).distinct()


def silver_companies(docs: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Distinct company tuples passing the profile's company rules."""
    flat = lift_nested(docs, keep=()).select(*COMPANY_FIELDS)
    return profile.company.apply(flat).distinct()


def silver_risk(risk: DataFrame, profile: Profile = STRICT) -> DataFrame:
    """Risk rows passing the profile's risk rules; not de-duplicated."""
    return profile.risk.apply(risk.select("client_id", "score_1", "score_2", "score_3"))


def write_silver(
    docs: DataFrame, risk: DataFrame, root: str, profile: Profile = STRICT
) -> Silver:
    """Write the four silver tables below ``<root>/silver`` and return their paths."""
    base = f"{root.rstrip('/')}/silver"
    silver = Silver(
        transactions=f"{base}/transactions",
        persons=f"{base}/persons",
        companies=f"{base}/companies",
        risk=f"{base}/risk",
    )
    write_parquet(silver_transactions(docs, profile), silver.transactions)
    write_parquet(silver_persons(docs, profile), silver.persons)
    write_parquet(silver_companies(docs, profile), silver.companies)
    write_parquet(silver_risk(risk, profile), silver.risk)
    return silver


def land_and_refine(
    spark: SparkSession,
    documents: DataFrame,
    risk: DataFrame,
    root: str,
    profile: Profile = STRICT,
    bronze_format: str = "parquet",
) -> Silver:
    """Bronze landing followed by the silver tables."""
    docs_path = land_raw(documents, root, "documents", bronze_format)
    risk_format = "csv" if bronze_format == "json" else bronze_format
    risk_path = land_raw(risk, root, "credit_risk", risk_format)
    docs = read_bronze_documents(spark, docs_path, bronze_format)
    bronze_risk = read_bronze_risk(spark, risk_path, risk_format)
    return write_silver(docs, bronze_risk, root, profile)


def merchant_rows(companies: DataFrame, merchant: str) -> DataFrame:
    """The merchant dimension cut to one merchant name, written so that Spark sees its size.

    All fact rows that survive the merchant filter share these few ids. Spark broadcasts the
    short list, which filters the fact where it lies instead of sending them to one task.
    """
    return written(companies.filter(F.col("company_name") == F.lit(merchant)), "merchant")


def gold_band_reports(
    spark: SparkSession, silver: Silver, merchant: str, min_amount: float = 500.0
) -> DataFrame:
    """Lazy band-report rows from the silver tables (not yet written)."""
    txn, persons, companies, risk = silver.read(spark)
    wide = star_join(txn, persons, merchant_rows(companies, merchant), risk)
    return band_reports(report_base(wide, merchant, min_amount))


def read_reports(spark: SparkSession, path: str, fmt: str = "parquet", encoding: str = "UTF-8") -> DataFrame:
    """Band reports written partitioned by ``report``, columns in report order."""
    if fmt == "csv":
        df = read_delimited(
            spark, path, schema=REPORT_SCHEMA, sep="|", encoding=encoding, null_value=NULL_TEXT
        )
    else:
        df = read_parquet(spark, path, REPORT_SCHEMA)
    return df.select(*REPORT_FIELDS)


def medallion_reports(
    spark: SparkSession,
    documents: DataFrame,
    risk: DataFrame,
    root: str,
    merchant: str,
    profile: Profile = STRICT,
    bronze_format: str = "parquet",
) -> DataFrame:
    """Run the whole pipeline below ``root`` and return the gold reports read back."""
    silver = land_and_refine(spark, documents, risk, root, profile, bronze_format)
    gold = f"{root.rstrip('/')}/gold/band_reports"
    # The reports are a thin slice of the wide table spread over every task: rebalance so
    # each report lands in a few files instead of one per task.
    write_parquet(gold_band_reports(spark, silver, merchant), gold, partition_by=["report"], rebalance=True)
    return read_reports(spark, gold)


def csv_band_reports(
    spark: SparkSession,
    documents: DataFrame,
    risk: DataFrame,
    root: str,
    merchant: str,
    profile: Profile,
    encoding: str = "ISO-8859-1",
) -> DataFrame:
    """Reports straight from the documents and risk rows, written as pipe text per report.

    Each report lands in its own folder (``report=<n>``) as headed pipe-delimited text in
    ``encoding``; the result is read back from those folders.
    """
    txn = silver_transactions(documents, profile)
    persons = silver_persons(documents, profile)
    companies = silver_companies(documents, profile)
    scored = silver_risk(risk, profile)
    wide = star_join(txn, persons, merchant_rows(companies, merchant), scored)
    reports = band_reports(report_base(wide, merchant))
    out = f"{root.rstrip('/')}/gold/band_reports_text"
    write_delimited(
        reports, out, sep="|", encoding=encoding, partition_by=["report"], null_value=NULL_TEXT
    )
    return read_reports(spark, out, fmt="csv", encoding=encoding)


def add_source_day(df: DataFrame, column: str = "source_file") -> DataFrame:
    """The file day ``YYYY-MM-DD`` taken from a bronze path ``.../<day>/<file>``."""
    return df.withColumn("file_day", F.regexp_extract(F.col(column), r"(\d{4}-\d{2}-\d{2})/[^/]*$", 1))

"""Streams with late and repeated files, hot payers, and odd lines, on hand-made rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from lakeshelf.operators.modeling import star_join
from lakeshelf.operators.reports import REPORT_SCHEMA, orphan_transactions
from lakeshelf.plans.medallion import NULL_TEXT, read_reports
from lakeshelf.sources import schemas
from lakeshelf.sources.writers import write_delimited
from lakeshelf.streaming.ingest import stream_batches_to_days, stream_merchant_day_totals
from lakeshelf.workspace import new_workspace


def _land(spark, landing, month, file_name):
    """One landed file of two rows for a day of a month, the second row twice."""
    loaded = datetime(2024, month, 2)
    rows = [
        {"person_id": "1", "company_id": "a", "amount": 1.0 * month, "batch_day": f"2024-0{month}-01", "file_name": file_name, "loaded_at": loaded},
        {"person_id": "2", "company_id": "b", "amount": 0.5, "batch_day": "2024-01-01", "file_name": file_name, "loaded_at": loaded},
    ]
    spark.createDataFrame([*rows, rows[1]], schemas.ARRIVED_BATCH).coalesce(1).write.mode("append").parquet(landing)


def test_late_and_repeated_files_count_once_across_restarts(spark):
    root = new_workspace(spark, "stream-test")
    landing, tables = f"{root}/landing", {}
    expected_days, expected_totals = [], {}
    for months in ((5, 4), (1, 5, 2)):  # newest first; the file of May is delivered again
        for month in months:
            _land(spark, landing, month, f"f{month}")
        tables["rows"] = stream_batches_to_days(spark, landing, f"{root}/days", f"{root}/c1", files_per_trigger=1)
        tables["totals"] = stream_merchant_day_totals(spark, landing, f"{root}/totals", f"{root}/c2", files_per_trigger=1)
    for month in (1, 2, 4, 5):
        expected_days += [("1", f"f{month}", f"2024-0{month}-01"), ("2", f"f{month}", "2024-01-01")]
        expected_totals["a", f"2024-0{month}-01"] = (1, 1.0 * month)
    expected_totals["b", "2024-01-01"] = (4, 2.0)
    assert sorted((r.person_id, r.file_name, r.batch_day) for r in tables["rows"].collect()) == sorted(expected_days)
    assert {(r.company_id, r.batch_day): (r.n, r.amount_sum) for r in tables["totals"].collect()} == expected_totals


@pytest.fixture
def low_skew_limits(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_hot_payer_is_split(spark, low_skew_limits):
    """60 % of the transactions have one payer, who has two versions."""
    txn = spark.range(20_000).repartition(8).select(
        F.when(F.col("id") % 10 < 6, "hot").otherwise(F.col("id").cast("string")).alias("person_id"),
        (F.col("id") % 50).cast("string").alias("company_id"),
        F.rand(1).alias("amount"),
        F.sha2(F.col("id").cast("string"), 256).alias("txn_date"),
    )
    persons = spark.createDataFrame([("hot", "x", 30, 1.0), ("hot", "x", 31, 1.0)], schemas.PERSON_STRUCT)
    companies = spark.range(50).select(F.col("id").cast("string").alias("company_id"), F.lit("m").alias("company_name"))
    risk = spark.createDataFrame([("hot", 0.1, 0.2, 0.3)], schemas.RISK)
    wide = star_join(txn, persons, companies, risk)
    orphans = orphan_transactions(txn, persons, companies, risk)
    for df, n in ((wide, 24_000), (orphans, 8_000)):
        assert len(df.collect()) == n
        assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_empty_text_and_null_stay_apart_in_text_reports(spark):
    names = [c.strip().split()[0] for c in REPORT_SCHEMA.split(",")] if isinstance(REPORT_SCHEMA, str) else REPORT_SCHEMA.fieldNames()
    row = dict.fromkeys(names)
    rows = spark.createDataFrame([row | {"txn_date": "", "report": 1}, row | {"txn_date": None, "report": 1}], REPORT_SCHEMA)
    path = new_workspace(spark, "report-test")
    write_delimited(rows, path, partition_by=["report"], null_value=NULL_TEXT)
    assert {r.txn_date for r in read_reports(spark, path, fmt="csv").collect()} == {"", None}

"""Shared fixtures: one local Spark session, the data folders, and a SQL comparer."""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = (
    "bank_docs",
    "persons",
    "credit_risk",
    "companies",
    "daily_batches",
    "doc_lines",
    "employees",
    "departments",
    "grade_files",
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    scratch = tempfile.mkdtemp(prefix="lakeshelf-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lakeshelf-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoint")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same_rows(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    """The DataFrame holds the same bag of rows (and column names) as the SQL."""
    cols, expected = sql_rows(data_dir, sql)
    got = df.collect()
    assert df.columns == cols
    a = [repr(_norm(tuple(r))) for r in got]
    b = [repr(_norm(tuple(r))) for r in expected]
    if not ordered:
        a, b = sorted(a), sorted(b)
    assert len(a) == len(b)
    assert a == b

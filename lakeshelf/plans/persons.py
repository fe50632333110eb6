"""Jobs over the person file (``persons``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import iso_date, stable_mean, stable_sum
from lakeshelf.operators.relational import first_rows, sql_over_views
from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_delimited, read_parquet, read_table
from lakeshelf.sources.writers import write_delimited, write_lake_table, write_parquet
from lakeshelf.workspace import new_workspace

PERSON_COLUMNS = "person_id, name, phone, email, joined_on, age, salary, employer_id"


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons projected to id, name, age and salary."""
    return _persons(spark, data_dir).select("person_id", "name", "age", "salary")


SELECT_COLUMNS_SQL = "SELECT person_id, name, age, salary FROM persons"


def limit_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten persons by id, then name, then salary (all ascending, nulls first).

    The remaining columns break any further tie so that reruns return the same rows.
    """
    order = [
        F.col(c).asc_nulls_first()
        for c in ("person_id", "name", "salary", "age", "phone", "email", "joined_on", "employer_id")
    ]
    return first_rows(_persons(spark, data_dir), n, order)


LIMIT_ROWS_SQL = f"""
SELECT {PERSON_COLUMNS} FROM persons
ORDER BY person_id NULLS FIRST, name NULLS FIRST, salary NULLS FIRST, age NULLS FIRST,
         phone NULLS FIRST, email NULLS FIRST, joined_on NULLS FIRST, employer_id NULLS FIRST
LIMIT 10
"""


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with 30 <= age <= 39 (closed) and 1000 <= salary < 5000 (half-open)."""
    p = _persons(spark, data_dir)
    return p.filter(F.col("age").between(30, 39) & (F.col("salary") >= 1000) & (F.col("salary") < 5000))


FILTER_RANGES_SQL = f"""
SELECT {PERSON_COLUMNS} FROM persons
WHERE age BETWEEN 30 AND 39 AND salary >= 1000 AND salary < 5000
"""


def filter_all_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons older than 60 with a salary above 20000 and an id present."""
    p = _persons(spark, data_dir)
    return p.filter((F.col("age") > 60) & (F.col("salary") > 20000) & F.col("person_id").isNotNull())


FILTER_ALL_CONDITIONS_SQL = f"""
SELECT {PERSON_COLUMNS} FROM persons WHERE age > 60 AND salary > 20000 AND person_id IS NOT NULL
"""


def filter_any_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons older than 60 or with a salary above 20000; one true side suffices."""
    p = _persons(spark, data_dir)
    return p.filter((F.col("age") > 60) | (F.col("salary") > 20000))


FILTER_ANY_CONDITION_SQL = f"SELECT {PERSON_COLUMNS} FROM persons WHERE age > 60 OR salary > 20000"


def sql_positional_params(
    spark: SparkSession, data_dir: str, min_age: int = 30, min_salary: float = 5000
) -> DataFrame:
    """SQL over the person view with thresholds bound in order."""
    return sql_over_views(
        spark,
        "SELECT * FROM persons WHERE age > ? AND salary > ?",
        {"persons": _persons(spark, data_dir)},
        args=[min_age, min_salary],
    )


SQL_POSITIONAL_PARAMS_SQL = f"SELECT {PERSON_COLUMNS} FROM persons WHERE age > 30 AND salary > 5000"


def senior_persons(persons: DataFrame, min_age: int = 60) -> DataFrame:
    """Persons older than ``min_age``; a null age is excluded."""
    return persons.filter(F.col("age") > min_age)


def gold_senior_persons(spark: SparkSession, silver_person_root: str, gold_path: str) -> DataFrame:
    """Every person batch one folder below ``silver_person_root`` → age > 60 → gold Parquet."""
    batches = read_parquet(spark, f"{silver_person_root.rstrip('/')}/*/*.parquet", schemas.PERSON)
    write_parquet(senior_persons(batches), gold_path)
    return read_parquet(spark, gold_path, schemas.PERSON)


GOLD_SENIOR_PERSONS_SQL = f"SELECT {PERSON_COLUMNS} FROM persons WHERE age > 60"


def age_summary(persons: DataFrame) -> DataFrame:
    """Per age: count of ages, earliest ISO joining date, salary sum, max and mean."""
    return persons.groupBy("age").agg(
        F.count("age").alias("n"),
        F.min(iso_date("joined_on")).alias("first_joined"),
        stable_sum("salary").alias("salary_sum"),
        F.max("salary").alias("salary_max"),
        stable_mean("salary").alias("salary_avg"),
    )


AGE_SUMMARY_SCHEMA = (
    "age int, n bigint, first_joined date, salary_sum double, salary_max double, salary_avg double"
)


def age_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The age summary written as pipe text, Snappy Parquet and a lake table.

    The summary is computed once and materialised as Parquet; the text and lake copies are
    written from that Parquet copy, so the persons are aggregated only once.
    """
    root = new_workspace(spark, "age-summary")
    parquet_path, text_path, lake_path = f"{root}/parquet", f"{root}/text", f"{root}/lake"
    write_parquet(age_summary(_persons(spark, data_dir)), parquet_path, compression="snappy")
    stored = read_parquet(spark, parquet_path)
    write_delimited(stored, text_path, sep="|")
    write_lake_table(stored, lake_path)
    text = read_delimited(spark, text_path, schema=AGE_SUMMARY_SCHEMA, sep="|")
    # Each copy is read back. Equal copies make one row per age; a copy that differs shows.
    return text.union(read_parquet(spark, lake_path)).union(stored).distinct()


AGE_SUMMARY_EXPORT_SQL = r"""
SELECT age, count(age)::BIGINT AS n,
       min(CASE WHEN regexp_full_match(joined_on, '\d{4}-\d{2}-\d{2}') THEN try_cast(joined_on AS DATE) END)
         AS first_joined,
       round(sum(salary), 6) AS salary_sum, max(salary) AS salary_max,
       round(sum(salary), 6) / count(salary) AS salary_avg
FROM persons GROUP BY age
"""


def pandas_round_trip(spark: SparkSession, data_dir: str, fn=None) -> DataFrame:
    """Persons through the pandas-on-Spark frame and back, index dropped, nothing collected.

    The frame gets a distributed default index (no single-partition numbering). ``fn``
    may transform the pandas-on-Spark frame on the way.
    """
    import pyspark.pandas as ps

    with ps.option_context("compute.default_index_type", "distributed"):
        frame = _persons(spark, data_dir).pandas_api()
        if fn is not None:
            frame = fn(frame)
        return frame.to_spark()


PANDAS_ROUND_TRIP_SQL = f"SELECT {PERSON_COLUMNS} FROM persons"

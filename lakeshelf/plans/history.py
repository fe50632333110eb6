"""Person versions over time, and the jobs that look facts up as of a day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import day_from_text, iso_date
from lakeshelf.operators.modeling import lift_nested
from lakeshelf.operators.quality import STRICT
from lakeshelf.sources.readers import read_table
from lakeshelf.sources.writers import write_parquet
from lakeshelf.workspace import new_workspace, written

VERSION = ("person_name", "age", "salary")


def person_versions(docs: DataFrame) -> DataFrame:
    """The versions of each person found in documents, with the days each was valid.

    A day's version is the one with the highest salary, then age, then name. Documents are
    reduced to one row per person and day before the shuffle, so a busy payer costs no more
    than the calendar has days.
    """
    rows = STRICT.person.apply(lift_nested(docs, keep=())).withColumn("day", day_from_text("txn_date"))
    daily = (
        rows.where("day IS NOT NULL")
        .groupBy("person_id", "day")
        .agg(F.max(F.struct("salary", "age", "person_name")).alias("version"))
    )
    by_day = Window.partitionBy("person_id").orderBy("day")
    starts = daily.withColumn("before", F.lag("version").over(by_day)).where("NOT version <=> before")
    return starts.select(
        "person_id",
        *[F.col(f"version.{c}").alias(c) for c in VERSION],
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"),
    )


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name, age and salary known for each person, with the days each version was valid."""
    return person_versions(read_table(spark, data_dir, "bank_docs"))


PERSON_HISTORY_SQL = r"""
WITH rows AS (
  SELECT person.person_id AS person_id, person.person_name AS person_name, person.age AS age,
         person.salary AS salary,
         CASE WHEN regexp_full_match(txn.txn_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(txn.txn_date AS DATE)
              WHEN regexp_full_match(txn.txn_date, '\d{2}/\d{2}/\d{4}')
                THEN CAST(try_strptime(txn.txn_date, '%d/%m/%Y') AS DATE) END AS d
  FROM bank_docs
), daily AS (
  SELECT * FROM rows
  WHERE person_id IS NOT NULL AND person_name IS NOT NULL AND NOT isnan(salary)
    AND salary BETWEEN 0 AND 10000 AND age > 0 AND age < 60 AND d IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY person_id, d ORDER BY salary DESC, age DESC, person_name DESC) = 1
), starts AS (
  SELECT * FROM daily
  WINDOW w AS (PARTITION BY person_id ORDER BY d)
  QUALIFY lag(d) OVER w IS NULL OR (person_name, age, salary)
    IS DISTINCT FROM (lag(person_name) OVER w, lag(age) OVER w, lag(salary) OVER w)
)
SELECT person_id, person_name, age, salary, d AS valid_from,
       CAST(lead(d) OVER (PARTITION BY person_id ORDER BY d) - 1 AS DATE) AS valid_to
FROM starts
"""


def with_version_as_of(facts: DataFrame, versions: DataFrame, day: str) -> DataFrame:
    """``facts`` with the person's name, age and salary as known on the ``day`` each row names.

    The version is looked up once for each person and day, by a window over both timelines.
    That table is written, so that the join with the facts can split a busy person.
    """
    asked = facts.select("person_id", F.col(day).alias("asked_day")).distinct()
    asked = asked.withColumn("day", iso_date("asked_day")).where("person_id IS NOT NULL AND day IS NOT NULL")
    known = versions.select("person_id", F.col("valid_from").alias("day"), F.struct(*VERSION).alias("version"))
    upto = Window.partitionBy("person_id").orderBy("day")  # up to the day, and all of that day
    timeline = asked.unionByName(known, allowMissingColumns=True).withColumn(
        "version", F.last("version", ignorenulls=True).over(upto)
    )
    found = timeline.where("asked_day IS NOT NULL AND version IS NOT NULL").select(
        F.col("person_id").alias("known_id"), "asked_day", "version"
    )
    match = (F.col("person_id") == F.col("known_id")) & (F.col(day) == F.col("asked_day"))
    return facts.join(written(found, "versions-as-of"), match, "left").select(
        *facts.columns, *[F.col(f"version.{c}").alias(c) for c in VERSION]
    )


def transaction_payer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch transaction with its payer's name, age and salary as known on that day."""
    batches = read_table(spark, data_dir, "daily_batches").select("person_id", "company_id", "amount", "batch_day")
    return with_version_as_of(batches, person_history(spark, data_dir), "batch_day")


TRANSACTION_PAYER_AS_OF_SQL = rf"""
SELECT b.person_id, b.company_id, b.amount, b.batch_day, h.person_name, h.age, h.salary
FROM daily_batches b LEFT JOIN ({PERSON_HISTORY_SQL}) h
  ON b.person_id = h.person_id AND regexp_full_match(b.batch_day, '\d{{4}}-\d{{2}}-\d{{2}}')
  AND try_cast(b.batch_day AS DATE) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
"""


def document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the nested documents as they came."""
    documents = lift_nested(read_table(spark, data_dir, "bank_docs"), keep=())
    return documents.select(F.lit("documents").alias("feed"), *CONFORMED_INPUT)


def batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of the flat batches; a redelivered row counts once."""
    batches = read_table(spark, data_dir, "daily_batches").distinct().withColumnRenamed("batch_day", "txn_date")
    return batches.select(F.lit("batches").alias("feed"), *CONFORMED_INPUT)


CONFORMED_INPUT = ("person_id", "company_id", "amount", "txn_date")


def conformed(rows: DataFrame) -> DataFrame:
    """``rows`` with the repaired merchant id and date, and whether they pass or are quarantined."""
    digits = F.when(F.col("company_id").rlike(r"^[0-9]+\z"), F.regexp_replace("company_id", "^0+(?=[0-9])", ""))
    rows = rows.withColumn("merchant", digits).withColumn("txn_day", day_from_text("txn_date"))
    good = "person_id IS NOT NULL AND merchant IS NOT NULL AND txn_day IS NOT NULL AND amount >= 0 AND amount < 10000"
    return rows.withColumn("status", F.when(F.expr(good), "passed").otherwise("quarantined"))


def passed(tagged: DataFrame) -> DataFrame:
    """The rows that pass, with their repaired values."""
    return tagged.where("status = 'passed'").select(
        "feed", "person_id", F.col("merchant").alias("company_id"), "amount", "txn_day"
    )


def conformed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of both feeds with repaired merchant ids and dates.

    Rows that cannot be repaired are written beside them, under ``status=quarantined``, with
    their original values. A redelivered batch row counts once.
    """
    tagged = conformed(document_rows(spark, data_dir).unionByName(batch_rows(spark, data_dir)))
    path = f"{new_workspace(spark, 'conformed')}/transactions"
    write_parquet(tagged, path, partition_by=["status"])
    return passed(spark.read.schema(tagged.schema).parquet(path))


CONFORMED_TRANSACTIONS_SQL = r"""
WITH rows AS (
  SELECT 'documents' AS feed, person.person_id AS person_id, company.company_id AS company_id,
         txn.amount AS amount, txn.txn_date AS day_text FROM bank_docs
  UNION ALL
  SELECT 'batches', person_id, company_id, amount, batch_day FROM (SELECT DISTINCT * FROM daily_batches) b
), typed AS (
  SELECT *, CASE WHEN regexp_full_match(day_text, '\d{4}-\d{2}-\d{2}') THEN try_cast(day_text AS DATE)
                 WHEN regexp_full_match(day_text, '\d{2}/\d{2}/\d{4}')
                   THEN CAST(try_strptime(day_text, '%d/%m/%Y') AS DATE) END AS txn_day
  FROM rows
)
SELECT feed, person_id, coalesce(nullif(ltrim(company_id, '0'), ''), '0') AS company_id, amount, txn_day
FROM typed
WHERE person_id IS NOT NULL AND regexp_full_match(company_id, '[0-9]+') AND txn_day IS NOT NULL
  AND amount >= 0 AND amount < 10000 AND NOT isnan(amount)
"""

"""Jobs over the flat daily transaction batches (``daily_batches``) with persons and merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import stable_sum
from lakeshelf.operators.relational import outer_join, sql_over_views
from lakeshelf.sources.readers import read_parquet, read_table
from lakeshelf.sources.writers import write_parquet
from lakeshelf.workspace import new_workspace, written


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_batches")


def _persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "persons")


def _txn_side(spark: SparkSession, data_dir: str) -> DataFrame:
    # The merchant id is renamed apart from the person's employer id.
    return _batches(spark, data_dir).select(
        F.col("person_id").alias("txn_person_id"),
        F.col("company_id").alias("merchant_id"),
        "amount",
        "batch_day",
    )


def _person_side(spark: SparkSession, data_dir: str) -> DataFrame:
    return _persons(spark, data_dir).select("person_id", "name", "age", "salary", "employer_id")


def join_txn_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their person (inner join on the exact person id)."""
    t = _txn_side(spark, data_dir)
    p = _person_side(spark, data_dir)
    return t.join(p, t["txn_person_id"] == p["person_id"], "inner")


def join_aliased(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same join with columns addressed through relation aliases."""
    t = _batches(spark, data_dir).alias("t")
    p = _persons(spark, data_dir).alias("p")
    return t.join(p, F.col("t.person_id") == F.col("p.person_id"), "inner").select(
        F.col("t.person_id").alias("txn_person_id"),
        F.col("t.company_id").alias("merchant_id"),
        F.col("t.amount").alias("amount"),
        F.col("t.batch_day").alias("batch_day"),
        F.col("p.person_id").alias("person_id"),
        F.col("p.name").alias("name"),
        F.col("p.age").alias("age"),
        F.col("p.salary").alias("salary"),
        F.col("p.employer_id").alias("employer_id"),
    )


_JOIN_SELECT = """
SELECT t.person_id AS txn_person_id, t.company_id AS merchant_id, t.amount, t.batch_day,
       p.person_id, p.name, p.age, p.salary, p.employer_id
FROM daily_batches t {how} JOIN persons p ON t.person_id = p.person_id
"""
JOIN_TXN_PERSON_SQL = _JOIN_SELECT.format(how="INNER")
JOIN_ALIASED_SQL = JOIN_TXN_PERSON_SQL
JOIN_LEFT_TXN_PERSON_SQL = _JOIN_SELECT.format(how="LEFT")
JOIN_RIGHT_TXN_PERSON_SQL = _JOIN_SELECT.format(how="RIGHT")
JOIN_FULL_TXN_PERSON_SQL = _JOIN_SELECT.format(how="FULL OUTER")


def join_left_txn_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their person, keeping transactions without one."""
    return outer_join(_txn_side(spark, data_dir), _person_side(spark, data_dir), "txn_person_id", "person_id", "left")


def join_right_txn_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their person, keeping persons without a transaction."""
    return outer_join(_txn_side(spark, data_dir), _person_side(spark, data_dir), "txn_person_id", "person_id", "right")


def join_full_txn_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their person, keeping unmatched rows of both sides."""
    return outer_join(_txn_side(spark, data_dir), _person_side(spark, data_dir), "txn_person_id", "person_id", "full")


def sql_over_views_job(spark: SparkSession, data_dir: str, min_age: int = 30, min_amount: float = 1000) -> DataFrame:
    """SQL over views of persons and batches; the first result is itself a view."""
    views = {"persons": _persons(spark, data_dir), "daily_batches": _batches(spark, data_dir)}
    sql_over_views(spark, "SELECT * FROM PERSONS WHERE age > :min_age", views, {"min_age": min_age}).createOrReplaceTempView(
        "persons_over_age"
    )
    return spark.sql(
        """
        SELECT p.person_id, p.name, p.age, b.company_id, b.amount, b.batch_day
        FROM persons_over_age p JOIN Daily_Batches b ON p.person_id = b.person_id
        WHERE b.amount > :min_amount
        """,
        args={"min_amount": min_amount},
    )


SQL_OVER_VIEWS_SQL = """
SELECT p.person_id, p.name, p.age, b.company_id, b.amount, b.batch_day
FROM (SELECT * FROM persons WHERE age > 30) p JOIN daily_batches b ON p.person_id = b.person_id
WHERE b.amount > 1000
"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch columns renamed so the merchant id cannot pass for an employer id."""
    return _batches(spark, data_dir).select(
        "person_id",
        F.col("company_id").alias("merchant_id"),
        "amount",
        F.col("batch_day").alias("txn_day"),
    )


RENAME_COLUMNS_SQL = "SELECT person_id, company_id AS merchant_id, amount, batch_day AS txn_day FROM daily_batches"


def merchant_day_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every merchant paired with every transaction day: the frame of a zero-filled report.

    The output is by definition the product of the two lists. The days are reduced to
    their distinct values first, at most one per calendar day, and written once, so that
    Spark sees how small the list is.
    """
    companies = read_table(spark, data_dir, "companies")
    days = written(_batches(spark, data_dir).select("batch_day").distinct(), "batch-days")
    return companies.crossJoin(days).select("company_id", "company_name", "batch_day")


MERCHANT_DAY_GRID_SQL = """
SELECT c.company_id, c.company_name, d.batch_day
FROM companies c CROSS JOIN (SELECT DISTINCT batch_day FROM daily_batches) d
"""


def approx_distinct_payers(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct payers per merchant from mergeable HLL sketches.

    Each task builds one fixed-size sketch per merchant (``2**lg_config_k`` buckets, about
    1% relative error) and only sketches are shuffled. Small sets are held as exact hash
    coupons inside the sketch, so a merchant with few payers is counted exactly.
    """
    b = _batches(spark, data_dir).filter(F.col("company_id").isNotNull())
    sketches = b.groupBy("company_id").agg(F.hll_sketch_agg("person_id", lg_config_k).alias("_sketch"))
    return sketches.select("company_id", F.hll_sketch_estimate("_sketch").cast("bigint").alias("payers"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of valid amounts per merchant.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank error about
    ``n / accuracy``), merged after a partial aggregation.
    """
    b = _batches(spark, data_dir).filter(
        F.col("company_id").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount")
    )
    q = b.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", [0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("company_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def append_batches(spark: SparkSession, data_dir: str, split_day: str = "2024-04-01") -> DataFrame:
    """Batches before ``split_day`` written first, the rest appended; the folder read back."""
    path = f"{new_workspace(spark, 'append-batches')}/batches"
    b = _batches(spark, data_dir)
    write_parquet(b.filter(F.col("batch_day") < split_day), path, mode="overwrite")
    write_parquet(b.filter(~(F.col("batch_day") < split_day) | F.col("batch_day").isNull()), path, mode="append")
    stored = read_parquet(spark, path, b.schema)
    # Arrival times are stored without a time zone; they are returned as timestamps.
    return stored.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


APPEND_BATCHES_SQL = "SELECT person_id, company_id, amount, batch_day, file_name, loaded_at FROM daily_batches"


def _valid_amounts(b: DataFrame) -> DataFrame:
    return b.filter(F.col("company_id").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))


def merchant_day_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and batch day: valid rows and their total, zero on days without rows.

    The daily totals are aggregated first (partial aggregation before the shuffle), then
    left-joined onto the merchant-day grid, so the grid never meets raw rows.
    """
    totals = _valid_amounts(_batches(spark, data_dir)).groupBy("company_id", "batch_day").agg(
        F.count(F.lit(1)).alias("n"), stable_sum("amount").alias("amount_sum")
    )
    grid = merchant_day_grid(spark, data_dir)
    return grid.join(totals, ["company_id", "batch_day"], "left").select(
        "company_id",
        "company_name",
        "batch_day",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("amount_sum", F.lit(0.0)).alias("amount_sum"),
    )


MERCHANT_DAY_ZERO_FILLED_SQL = """
WITH t AS (
  SELECT company_id, batch_day, count(*) AS n, round(sum(amount), 6) AS amount_sum FROM daily_batches
  WHERE company_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  GROUP BY company_id, batch_day
)
SELECT c.company_id, c.company_name, d.batch_day, coalesce(t.n, 0)::BIGINT AS n,
       coalesce(t.amount_sum, 0.0) AS amount_sum
FROM companies c CROSS JOIN (SELECT DISTINCT batch_day FROM daily_batches) d
LEFT JOIN t ON t.company_id = c.company_id AND t.batch_day = d.batch_day
"""


def redelivered_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch files delivered more than once: every row of such a file repeats exactly.

    ``deliveries`` is the smallest number of times any of the file's rows appears. Rows
    are first counted per distinct row (a partial aggregate), then per file.
    """
    b = _batches(spark, data_dir)
    per_row = b.groupBy(*b.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("file_name").agg(
        F.min("batch_day").alias("batch_day"),
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("_copies").cast("bigint").alias("deliveries"),
    )
    return per_file.filter(F.col("deliveries") > 1)


REDELIVERED_BATCH_FILES_SQL = """
WITH r AS (
  SELECT file_name, batch_day, count(*) AS copies FROM daily_batches
  GROUP BY person_id, company_id, amount, batch_day, file_name, loaded_at
)
SELECT file_name, min(batch_day) AS batch_day, sum(copies)::BIGINT AS rows,
       count(*)::BIGINT AS distinct_rows, min(copies)::BIGINT AS deliveries
FROM r GROUP BY file_name HAVING min(copies) > 1
"""


def late_batch_files(spark: SparkSession, data_dir: str, on_time_days: int = 1) -> DataFrame:
    """Deliveries of batch files that arrived more than ``on_time_days`` after their day.

    One row per delivery (file name and arrival time), with the arrival day, the delay in
    days and the rows delivered. A batch normally lands the day after its business day.
    """
    b = _batches(spark, data_dir)
    deliveries = b.groupBy("file_name", "loaded_at", "batch_day").agg(F.count(F.lit(1)).alias("rows"))
    arrived = F.to_date("loaded_at")
    return (
        deliveries.withColumn("arrived_on", arrived)
        .withColumn("delay_days", F.datediff(arrived, F.try_to_date("batch_day")))
        .filter(F.col("delay_days") > on_time_days)
        .select("file_name", "batch_day", "arrived_on", "delay_days", "rows")
    )


LATE_BATCH_FILES_SQL = """
SELECT file_name, batch_day, CAST(loaded_at AS DATE) AS arrived_on,
       date_diff('day', CAST(batch_day AS DATE), CAST(loaded_at AS DATE))::INTEGER AS delay_days,
       count(*)::BIGINT AS rows
FROM daily_batches
GROUP BY file_name, loaded_at, batch_day
HAVING date_diff('day', CAST(batch_day AS DATE), CAST(loaded_at AS DATE)) > 1
"""


def payer_concentration(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Per merchant: payers, total paid, and the share paid by its ``top_n`` largest payers.

    Payments are positive, non-NaN amounts with both ids. Totals per payer are aggregated
    first; the top payers per merchant come from a ranking window whose filter Spark turns
    into a group limit applied before the shuffle, so each task sends at most ``top_n``
    candidates per merchant however many payers a hot merchant has.
    """
    b = _batches(spark, data_dir).filter(
        F.col("company_id").isNotNull()
        & F.col("person_id").isNotNull()
        & F.col("amount").isNotNull()
        & ~F.isnan("amount")
        & (F.col("amount") > 0)
    )
    per_payer = b.groupBy("company_id", "person_id").agg(stable_sum("amount").alias("total"))
    rank = Window.partitionBy("company_id").orderBy(F.col("total").desc(), F.col("person_id"))
    top = (
        per_payer.withColumn("_rank", F.row_number().over(rank))
        .filter(F.col("_rank") <= top_n)
        .groupBy("company_id")
        .agg(stable_sum("total").alias("top_amount"))
    )
    summary = per_payer.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("payers"), stable_sum("total").alias("amount_total")
    )
    return summary.join(top, "company_id").select(
        "company_id",
        "payers",
        "amount_total",
        "top_amount",
        (F.col("top_amount") / F.col("amount_total")).alias("top_share"),
    )


PAYER_CONCENTRATION_SQL = """
WITH p AS (
  SELECT company_id, person_id, round(sum(amount), 6) AS total FROM daily_batches
  WHERE company_id IS NOT NULL AND person_id IS NOT NULL AND amount IS NOT NULL
    AND NOT isnan(amount) AND amount > 0
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY total DESC, person_id) AS rk FROM p
), t AS (SELECT company_id, round(sum(total), 6) AS top_amount FROM r WHERE rk <= 10 GROUP BY 1),
m AS (SELECT company_id, count(*)::BIGINT AS payers, round(sum(total), 6) AS amount_total FROM p GROUP BY 1)
SELECT m.company_id, m.payers, m.amount_total, t.top_amount, t.top_amount / m.amount_total AS top_share
FROM m JOIN t ON m.company_id = t.company_id
"""

"""Table loading and maintenance jobs: day partitions, landing zone, lake-table rewrites."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.operators import tables
from lakeshelf.operators.relational import delete_where, update_where
from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_lake_table, read_table
from lakeshelf.sources.writers import NULL_TEXT, replace_lake_table
from lakeshelf.workspace import new_workspace, remove_own_folder, written

DAY_TABLE = T.StructType(schemas.BATCH.fields + [T.StructField("batch_day", T.StringType())])
FILED_DAY_TABLE = T.StructType(
    schemas.BATCH.fields
    + [T.StructField("file_name", T.StringType()), T.StructField("batch_day", T.StringType())]
)


def scratch_database(spark: SparkSession, job: str) -> tuple[str, str]:
    """A fresh database for one run, located in a fresh workspace folder."""
    root = new_workspace(spark, job)
    name = f"lakeshelf_{job.replace('-', '_')}_{uuid.uuid4().hex[:8]}"
    tables.rebuild_database(spark, name, f"{root}/{name}.db")
    return name, root


def day_partitioned_table(spark: SparkSession, name: str, schema: T.StructType = DAY_TABLE) -> str:
    """A managed Parquet table partitioned by ``batch_day`` (its last column)."""
    tables.columnar_table(spark, name, schema, partition_by=["batch_day"])
    return name


def load_batches_by_day(spark: SparkSession, batches: DataFrame, table: str) -> None:
    """Append arrived batch rows, each under the partition of its file's day.

    The day is the file's metadata (``batch_day``), not a column of the file body. All
    files that have arrived are appended in one insert; a file delivered twice is appended
    twice.
    """
    tables.append_partitions(batches.select("person_id", "company_id", "amount", "batch_day"), table)


def daily_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch files appended under their day; partitions listed with row counts afterwards."""
    db, root = scratch_database(spark, "daily-load")
    table = day_partitioned_table(spark, f"{db}.daily_txn")
    load_batches_by_day(spark, read_table(spark, data_dir, "daily_batches"), table)
    tables.partition_inventory(spark, table, "batch_day").write.mode("overwrite").parquet(f"{root}/inventory")
    return spark.table(table).select("person_id", "company_id", "amount", "batch_day")


DAILY_PARTITION_LOAD_SQL = "SELECT person_id, company_id, amount, batch_day FROM daily_batches"


def reload_days(spark: SparkSession, batches: DataFrame, table: str, days: list[str] | None = None) -> None:
    """Idempotent load: each loaded day's partition is replaced by that day's distinct rows.

    Rows identical in every column (a redelivered file) count once. Days listed in
    ``days`` without rows are truncated; partitions of other days are untouched.
    """
    rows = batches.distinct().select("person_id", "company_id", "amount", "file_name", "batch_day")
    # The de-duplication shuffles on every column and scatters each day over all tasks;
    # rebalancing on the day lets each day land in a few adaptively sized files.
    tables.replace_partitions(spark, rows, table, "batch_day", days, rebalance=True)


def daily_partition_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's partition replaced by its batch files; reruns never duplicate rows."""
    db, _ = scratch_database(spark, "daily-reload")
    table = day_partitioned_table(spark, f"{db}.daily_txn", FILED_DAY_TABLE)
    reload_days(spark, read_table(spark, data_dir, "daily_batches"), table)
    return spark.table(table).select("person_id", "company_id", "amount", "file_name", "batch_day")


DAILY_PARTITION_RELOAD_SQL = """
SELECT person_id, company_id, amount, file_name, batch_day
FROM (SELECT DISTINCT * FROM daily_batches) d
"""


def compact_days(spark: SparkSession, table: str, target: int = 128 << 20) -> DataFrame:
    """Merge each day's small files of ``table``; returns ``batch_day, rows, files`` afterwards."""
    tables.compact_partitions(spark, table, "batch_day", target)
    return tables.partition_inventory(spark, table, "batch_day")


def rebuild_landing_zone(
    spark: SparkSession,
    raw_persons: str,
    raw_companies: str,
    raw_transactions: str,
    location: str,
    staging_db: str = "staging_zone",
    landing_db: str = "landing_zone",
) -> DataFrame:
    """Rebuild the text staging zone and the columnar landing zone from raw files.

    Both databases are dropped and recreated at fixed locations below ``location``. Staging
    tables are external pipe-text tables over the raw folders, null written as ``NULL_TEXT``
    (transactions partitioned by ``batch_day`` folders); landing tables are Parquet, transactions
    partitioned by ``batch_day``. A rerun overwrites them whole, so nothing of the previous one is
    left. Returns the landing transactions.
    """
    base = location.rstrip("/")
    zones = {"persons": schemas.PERSON, "companies": schemas.COMPANY, "transactions": DAY_TABLE}
    raw = {"persons": raw_persons, "companies": raw_companies, "transactions": raw_transactions}
    for db in (staging_db, landing_db):
        tables.rebuild_database(spark, db, f"{base}/{db}.db")
    for name, schema in zones.items():
        days = ["batch_day"] if name == "transactions" else None
        tables.text_table(spark, f"{staging_db}.{name}", schema, raw[name], partition_by=days, null_value=NULL_TEXT)
        tables.columnar_table(
            spark, f"{landing_db}.{name}", schema, partition_by=days, dynamic_overwrite=False,
            location=f"{base}/{landing_db}.db/{name}",
        )
        tables.truncate_reload(spark.table(f"{staging_db}.{name}"), f"{landing_db}.{name}")
    return spark.table(f"{landing_db}.transactions").select("person_id", "company_id", "amount", "batch_day")


def mask_condition() -> Column:
    """Persons older than 30 earning more than 1000: the rows to mask or delete."""
    return (F.col("age") > 30) & (F.col("salary") > 1000)


def load_by_month(spark: SparkSession, batches: DataFrame, staging: str, landing: str) -> list[tuple]:
    """Load month after month through one staging table into a day-partitioned table.

    The source is read once and split into a folder per month; each load then reads its own. The
    staging table is emptied before each month. Returns ``(month, staged rows, staged days,
    landed rows so far)`` for each, a list as long as the calendar.
    """
    root = new_workspace(spark, "months")
    dated = batches.where("batch_day IS NOT NULL").withColumn("month", F.substring("batch_day", 1, 7))
    dated.write.partitionBy("month").parquet(root)
    split = spark.read.schema(dated.schema).parquet(root)
    loads, landed = [], spark.table(landing).count()
    for (name,) in split.select("month").distinct().orderBy("month").collect():
        tables.truncate_reload(split.where(F.col("month") == name).drop("month"), staging)
        staged = tables.refresh(spark, staging)
        tables.append_partitions(staged, landing)
        counts = staged.agg(F.count(F.lit(1)), F.count_distinct("batch_day")).head()
        landed += counts[0]
        loads.append((name, *counts, landed))
    remove_own_folder(spark, root)
    return loads


def staging_truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions loaded month by month through one text staging table, with row counts."""
    db, root = scratch_database(spark, "staged-months")
    tables.text_table(spark, f"{db}.staging", schemas.DATED_BATCH, f"{root}/staging")
    landing = day_partitioned_table(spark, f"{db}.daily_txn")
    batches = read_table(spark, data_dir, "daily_batches").select(*schemas.DATED_BATCH.names)
    loads = load_by_month(spark, batches, f"{db}.staging", landing)
    return spark.createDataFrame(loads, "month string, staged_rows bigint, staged_days bigint, landed_rows bigint")


STAGING_TRUNCATE_RELOAD_SQL = """
SELECT batch_day[1:7] AS month, count(*)::BIGINT AS staged_rows, count(DISTINCT batch_day)::BIGINT AS staged_days,
       (sum(count(*)) OVER (ORDER BY batch_day[1:7]))::BIGINT AS landed_rows
FROM daily_batches WHERE batch_day IS NOT NULL GROUP BY batch_day[1:7]
"""


# Constants written over the phone and e-mail of masked persons.
MASK_VALUES = {"phone": "999999999", "email": "DUMMY@GMAIL.COM"}


def update_lake_table(
    spark: SparkSession, path: str, condition: Column, assignments: dict[str, Column], schema: T.StructType
) -> DataFrame:
    """Apply an update in place to the lake table at ``path`` and return its new contents."""
    current = read_lake_table(spark, path, schema=schema)
    staging = f"{new_workspace(spark, 'lake-update')}/staged"
    replace_lake_table(update_where(current, condition, assignments), path, staging)
    return read_lake_table(spark, path, schema=schema)


def delete_from_lake_table(spark: SparkSession, path: str, condition: Column, schema: T.StructType) -> DataFrame:
    """Delete the rows where ``condition`` is true from the lake table at ``path``."""
    current = read_lake_table(spark, path, schema=schema)
    staging = f"{new_workspace(spark, 'lake-delete')}/staged"
    replace_lake_table(delete_where(current, condition), path, staging)
    return read_lake_table(spark, path, schema=schema)


def mask_persons(spark: SparkSession, path: str) -> DataFrame:
    """Mask phone and e-mail of persons older than 30 earning more than 1000."""
    return update_lake_table(
        spark, path, mask_condition(), {k: F.lit(v) for k, v in MASK_VALUES.items()}, schemas.PERSON
    )


def delete_persons(spark: SparkSession, path: str) -> DataFrame:
    """Delete persons older than 30 earning more than 1000."""
    return delete_from_lake_table(spark, path, mask_condition(), schemas.PERSON)


def merge_persons(spark: SparkSession, path: str, versions: DataFrame) -> DataFrame:
    """Merge each person's current version into the person table at ``path``.

    Every row of a known person takes the version's name, age and salary; unknown persons are
    added. Merging the same versions again changes nothing. Returns the new contents.
    """
    current = read_lake_table(spark, path, schema=schemas.PERSON)
    source = versions.where("valid_to IS NULL").select(
        F.col("person_id").alias("source_id"), F.struct("person_name", "age", "salary").alias("new")
    )
    source = written(source, "current-versions")
    known = F.col("person_id") == F.col("source_id")
    fresh = {"name": "person_name", "age": "age", "salary": "salary"}
    updated = current.join(source, known, "left").select(
        *[
            F.when(F.col("new").isNotNull(), F.col(f"new.{fresh[c]}")).otherwise(F.col(c)).alias(c) if c in fresh else F.col(c)
            for c in schemas.PERSON.names
        ]
    )
    added = source.join(current.select("person_id"), known, "left_anti").select(
        F.col("source_id").alias("person_id"), *[F.col(f"new.{v}").alias(k) for k, v in fresh.items()]
    )
    staging = f"{new_workspace(spark, 'person-merge')}/staged"
    replace_lake_table(updated.unionByName(added, allowMissingColumns=True), path, staging)
    return read_lake_table(spark, path, schema=schemas.PERSON)


def insert_values(spark: SparkSession, table: str, rows: list[tuple]) -> None:
    """Append literal rows with bound values; whole numbers widen to the column types.

    Each value is a named parameter cast to its column's type; a ``None`` is written as a
    typed ``NULL``.
    """
    if not rows:
        return
    types = [f.dataType.simpleString() for f in spark.table(table).schema.fields]
    args: dict[str, object] = {}
    tuples = []
    for i, row in enumerate(rows):
        cells = []
        for j, (value, t) in enumerate(zip(row, types)):
            if value is None:
                cells.append(f"CAST(NULL AS {t})")
            else:
                args[f"v{i}_{j}"] = value
                cells.append(f"CAST(:v{i}_{j} AS {t})")
        tuples.append("(" + ", ".join(cells) + ")")
    spark.sql(f"INSERT INTO {tables._ident(table)} VALUES {', '.join(tuples)}", args=args)


def from_rows(spark: SparkSession, rows: list[tuple], columns: list[str]) -> DataFrame:
    """A small relation from literal rows; types come from the Python values (int → bigint)."""
    return spark.createDataFrame(rows, columns)

"""Catalog tables and their maintenance: text tables, day partitions, rebuilds.

Tables here are Spark catalog tables over files. Day-partitioned tables are *managed*
(they live below their database's location), so dropping a partition through the catalog
also removes its files; text tables over raw files are *external*, so dropping them keeps
the files. Every statement binds values as parameters; identifiers are checked.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a table identifier: {name!r}")
    return name


def _ddl_columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rebuild_database(spark: SparkSession, name: str, location: str) -> None:
    """Drop ``name`` with everything in it, then create it again at ``location``.

    Managed tables of the old database are deleted with it, so a rerun starts empty.
    """
    db = _ident(name)
    spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    spark.sql(f"CREATE DATABASE {db} LOCATION {_quote(location)}")


def text_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    *,
    sep: str = "|",
    encoding: str = "UTF-8",
    header: bool = True,
    partition_by: list[str] | None = None,
    date_format: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """An external table over delimited files in ``location``.

    It is empty until files arrive and shows new files after :func:`refresh`. With
    ``header`` the first line of each file is skipped; without it a header line becomes a
    row whose typed cells are null.
    """
    opts = {"sep": sep, "encoding": encoding, "header": str(header).lower()}
    if date_format:
        opts["dateFormat"] = date_format
    if null_value is not None:
        opts["nullValue"] = null_value
    options = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in opts.items())
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE {_ident(name)} ({_ddl_columns(schema)}) USING csv OPTIONS ({options})"
        f"{parts} LOCATION {_quote(location)}"
    )
    if partition_by:
        spark.sql(f"ALTER TABLE {_ident(name)} RECOVER PARTITIONS")
    return spark.table(name)


def refresh(spark: SparkSession, name: str) -> DataFrame:
    """Forget cached file listings so files added since the last read are seen."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_table_keep_files(spark: SparkSession, name: str) -> None:
    """Drop an external table's definition; its files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {_ident(name)}")


def columnar_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    *,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    dynamic_overwrite: bool = True,
    location: str | None = None,
) -> DataFrame:
    """A columnar table, created if absent: managed, or external at ``location``.

    Partitioned tables overwrite dynamically: an overwriting insert replaces only the
    partitions its rows belong to.
    """
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    opts = " OPTIONS ('partitionOverwriteMode' 'dynamic')" if (partition_by and dynamic_overwrite) else ""
    place = f" LOCATION {_quote(location)}" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_ident(name)} ({_ddl_columns(schema)}) USING {fmt}{opts}{parts}{place}")
    return spark.table(name)


def append_by_position(df: DataFrame, table: str) -> None:
    """Append rows to ``table``, matching columns by position and casting to its types."""
    df.write.insertInto(_ident(table), overwrite=False)


def insert_partition(spark: SparkSession, table: str, df: DataFrame, column: str, value: str) -> None:
    """Append ``df`` (the non-partition columns) under the static partition ``column = value``.

    The partition value comes from the load, not from the rows. Running it twice appends
    twice.
    """
    spark.sql(
        f"INSERT INTO {_ident(table)} PARTITION ({_ident(column)} = :value) SELECT * FROM {{rows}}",
        args={"value": value},
        rows=df,
    )


def _balanced(df: DataFrame, column: str) -> DataFrame:
    # Rebalance on the partition column before a partitioned write: adaptive execution
    # sizes the write tasks, so each day gets few files, and splits a hot day across tasks.
    # It shuffles the whole input, so it is worth it only when rows of one day are spread
    # thinly over many tasks.
    return df.hint("rebalance", column)


def append_partitions(df: DataFrame, table: str, rebalance_on: str | None = None) -> None:
    """Append rows to a partitioned table, each under the partition its columns name.

    Rows are written by the tasks that hold them; ``rebalance_on`` names the partition
    column to redistribute on first (see :func:`_balanced`).
    """
    rows = _balanced(df, rebalance_on) if rebalance_on else df
    rows.write.insertInto(_ident(table), overwrite=False)


def replace_partitions(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    column: str,
    values: list[str] | None = None,
    rebalance: bool = False,
) -> None:
    """Replace the partitions being loaded with ``df``'s rows; others stay untouched.

    ``values`` names the partitions being loaded. Any of them without rows in ``df`` is
    dropped, so an empty batch truncates its partition. Reloading the same rows gives the
    same table. ``rebalance`` redistributes rows on ``column`` first (see
    :func:`_balanced`).
    """
    rows = _balanced(df, column) if rebalance else df
    rows.write.insertInto(_ident(table), overwrite=True)
    if values:
        present = {r[0] for r in df.select(column).distinct().collect()} if values else set()
        for value in values:
            if value not in present:
                drop_partition(spark, table, column, value)


def drop_partition(spark: SparkSession, table: str, column: str, value: str) -> None:
    """Remove one partition from catalog and storage; no error if it is absent."""
    spark.sql(f"ALTER TABLE {_ident(table)} DROP IF EXISTS PARTITION ({_ident(column)} = {_quote(value)})")


def partition_values(spark: SparkSession, table: str) -> list[dict[str, str]]:
    """Partition specs known to the catalog (metadata only; no data is read)."""
    out = []
    for row in spark.sql(f"SHOW PARTITIONS {_ident(table)}").collect():
        spec = {}
        for part in row[0].split("/"):
            k, _, v = part.partition("=")
            spec[k] = _unescape(v)
        out.append(spec)
    return out


def _unescape(value: str) -> str:
    return re.sub(r"%([0-9A-Fa-f]{2})", lambda m: chr(int(m.group(1), 16)), value)


def delete_partitions(spark: SparkSession, table: str, column: str, values: list[str]) -> None:
    """Remove every partition whose ``column`` equals any of ``values`` (an OR of days).

    Only partitions the catalog lists are dropped; absent values are no error. Deleting
    every partition leaves an empty table with its schema.
    """
    wanted = set(values)
    for spec in partition_values(spark, table):
        if spec.get(column) in wanted:
            drop_partition(spark, table, column, spec[column])


def partition_inventory(spark: SparkSession, table: str, column: str) -> DataFrame:
    """Per partition holding rows: row count and number of data files."""
    return (
        spark.table(_ident(table))
        .groupBy(column)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col("_metadata.file_path")).alias("files"),
        )
    )


def truncate_reload(df: DataFrame, table: str) -> None:
    """Empty ``table`` and load ``df`` in its place (an empty ``df`` just empties it)."""
    df.write.insertInto(_ident(table), overwrite=True)


def _location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {_ident(table)}")
    return details.where("col_name = 'Location'").select("data_type").head()[0]


def _folder(file: Column) -> Column:
    """The folder of a file whose path is encoded as an address."""
    return F.url_decode(F.replace(F.regexp_extract(file, "^(.*)/[^/]*$", 1), F.lit("+"), F.lit("%2B")))


def crowded_partitions(spark: SparkSession, table: str, column: str, target: int) -> DataFrame:
    """Partitions with more data files than they need: ``<column>, size, files, wanted``.

    A partition may have one file if its data fit into ``target`` bytes, else twice its size
    divided by ``target``. ``wanted`` is the number of files of the target size.
    """
    size = F.sum("file_size")
    files = spark.table(_ident(table)).select(column, "_metadata.file_path", "_metadata.file_size").distinct()
    allowed = F.when(size <= target, 1).otherwise(F.ceil(2 * size / target))
    return (
        files.groupBy(column)
        .agg(size.alias("size"), F.count("*").alias("files"), F.ceil(size / target).alias("wanted"), allowed.alias("allowed"))
        .where("files > allowed")
        .drop("allowed")
    )


def compact_partitions(spark: SparkSession, table: str, column: str, target: int = 128 << 20) -> int:
    """Merge the small files of a table partitioned by ``column``; returns the partitions rewritten.

    The crowded partitions are written once to a new folder inside the table's own, then each is
    switched to its new files by one change in the catalog. Up to its switch a partition shows
    its old files and afterwards the new ones, so a failure at any point loses and doubles no
    row. Old files stay for readers that still use them. Nothing is written if no partition is
    crowded. There must be no other writer meanwhile.

    A task sorts its rows by partition in memory, where they take many times the size of their
    files. So small partitions share a task only up to an eighth of ``target``.
    """
    together = target // 8
    rewritten = set()
    while crowded := crowded_partitions(spark, table, column, target).collect():  # a row per partition
        folder = f"{_location(spark, table)}/_compacted-{uuid.uuid4().hex[:12]}"
        tasks, filled, first = 0, together, []
        for row in crowded:
            if row.wanted > 1 or filled + row.size > together:
                tasks, filled = tasks + row.wanted, 0 if row.wanted == 1 else together
            filled += row.size
            first.append((row[column], row.wanted, tasks - row.wanted))
        shares = spark.createDataFrame(first, "compacted string, wanted bigint, first bigint")
        rows = spark.table(table)
        rows = rows.join(F.broadcast(shares), rows[column].cast("string").eqNullSafe(F.col("compacted")))
        # A large partition's rows are dealt evenly to as many tasks as it shall have files.
        task = F.col("first") + F.monotonically_increasing_id() % F.col("wanted")
        (
            rows.withColumn("task", task.cast("int"))
            .repartitionById(tasks, "task")
            .select(*spark.table(table).columns)
            .write.partitionBy(column)
            .parquet(folder)
        )
        places = {
            row[column]: row.place
            for row in spark.read.schema(spark.table(table).schema).parquet(folder)
            .select(column, _folder(F.col("_metadata.file_path")).alias("place")).distinct().collect()
        }
        for row in crowded:
            value = "null" if row[column] is None else _quote(str(row[column]))
            spark.sql(
                f"ALTER TABLE {_ident(table)} PARTITION ({_ident(column)} = {value}) "
                f"SET LOCATION {_quote(places[row[column]])}"
            )
            rewritten.add(row[column])
        refresh(spark, table)
    return len(rewritten)

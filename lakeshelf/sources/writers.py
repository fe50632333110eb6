"""Writers for delimited text, Parquet, XML and mutable lake tables.

Writes are parallel: every task writes its own part files, so no write funnels through one
task (no ``coalesce(1)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshelf.workspace import path_exists, remove_own_folder

#: Stands for null in text files, where empty text stays empty.
NULL_TEXT = r"\N"


def write_delimited(
    df: DataFrame,
    path: str,
    *,
    sep: str = "|",
    encoding: str = "UTF-8",
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
    quote_all: bool = False,
    date_format: str | None = None,
    null_value: str | None = None,
) -> None:
    """Headed delimited text. Leading and trailing spaces in text are kept.

    With ``null_value`` nulls are written as that text, which keeps them apart from empty text.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if quote_all:
        writer = writer.option("quoteAll", True)
    if date_format:
        writer = writer.option("dateFormat", date_format)
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    mode: str = "overwrite",
    compression: str = "snappy",
    partition_by: list[str] | None = None,
    rebalance: bool = False,
) -> None:
    """Snappy Parquet (by default), optionally partitioned by columns.

    By default each task writes its own rows, one file per partition value it holds, with
    no shuffle. ``rebalance`` first redistributes rows on the partition columns so that
    adaptive execution sizes the write tasks (few files per value, a hot value split over
    several tasks); it costs a shuffle of the whole output, so it suits small outputs
    spread thinly over many tasks.
    """
    if partition_by and rebalance:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_xml(df: DataFrame, path: str, row_tag: str, root_tag: str, mode: str = "overwrite") -> None:
    """XML with one ``row_tag`` element per row under a ``root_tag`` element per file."""
    df.write.format("xml").option("rowTag", row_tag).option("rootTag", root_tag).mode(mode).save(path)


def write_lake_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> None:
    """Replace (or append to) the contents of a mutable lake table at ``path``.

    When ``df`` reads from ``path`` itself, an in-place overwrite would delete its own input
    before reading it. Such rewrites go through :func:`replace_lake_table`.
    """
    df.write.format(fmt).mode(mode).save(path)


def replace_lake_table(df: DataFrame, path: str, staging: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``, which may be derived from that table.

    The new contents are first written in full to ``staging``; only then is the target
    overwritten from the staged copy, so the old contents stay until the new ones exist.
    The staging folder must be one this run made; it is removed after the swap. Single
    writer, not atomic across the two steps.
    """
    spark = df.sparkSession
    df.write.format(fmt).mode("overwrite").save(staging)
    staged = spark.read.format(fmt).schema(df.schema).load(staging)
    staged.write.format(fmt).mode("overwrite").save(path)
    if path_exists(spark, path):
        remove_own_folder(spark, staging)


def land_raw(df: DataFrame, root: str, entity: str, fmt: str = "parquet") -> str:
    """Land records unchanged under ``<root>/bronze/<entity>`` and return that path.

    ``fmt`` is ``parquet`` (columnar copy, the default), ``json`` (JSON Lines, nested
    records kept) or ``csv`` (flat records, headed comma text, null as ``NULL_TEXT``).
    """
    path = f"{root.rstrip('/')}/bronze/{entity}"
    if fmt == "json":
        df.write.mode("overwrite").option("ignoreNullFields", True).json(path)
    elif fmt == "csv":
        write_delimited(df, path, sep=",", null_value=NULL_TEXT)
    else:
        df.write.mode("overwrite").format(fmt).save(path)
    return path

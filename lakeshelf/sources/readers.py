"""Readers for delimited text, JSON, XML, Parquet, lake tables and object storage.

All readers are lazy ``spark.read`` calls; none collects data. A declared schema is the
default because it avoids a full inference pass over the input, which at scale is a second
read of every file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the platform's Parquet tables, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_delimited(
    spark: SparkSession,
    path: str,
    *,
    schema: StructType | str | None = None,
    sep: str = "|",
    encoding: str = "UTF-8",
    header: bool = True,
    infer: bool = False,
    date_format: str | None = None,
    quote: str = '"',
    with_file_name: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Headed delimited text.

    With no schema and ``infer=False`` every column is a string named from the header. With
    ``infer=True`` Spark samples the files for types. With a schema, columns bind by
    position and cells that do not parse become null (permissive mode). A folder reads as
    the union of its files, each file's header dropped and duplicates kept.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
    reader = reader.option("quote", quote).option("mode", "PERMISSIVE")
    if date_format:
        reader = reader.option("dateFormat", date_format)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    if with_file_name:
        df = df.withColumn("_source_path", F.col("_metadata.file_path"))
    return df


def read_strings(spark: SparkSession, path: str, sep: str = "|", encoding: str = "UTF-8") -> DataFrame:
    """Headed delimited text with every column read as a string."""
    return read_delimited(spark, path, sep=sep, encoding=encoding)


def read_inferred(spark: SparkSession, path: str, sep: str = "|", encoding: str = "UTF-8") -> DataFrame:
    """Headed delimited text with column types inferred from the data."""
    return read_delimited(spark, path, sep=sep, encoding=encoding, infer=True)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON Lines; under a declared schema undeclared keys are ignored."""
    reader = spark.read.option("multiLine", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_xml(
    spark: SparkSession, path: str, row_tag: str, schema: StructType | None = None, whole_files: bool = False
) -> DataFrame:
    """One row per ``row_tag`` element; under a schema ids keep their written text.

    Text is kept exactly, surrounding spaces included; empty elements read as null. Under a
    schema a large file is split at its closing row tags, so that many tasks share it. Such files
    are UTF-8, their row elements do not nest, and no comment or CDATA section holds a row tag.
    ``whole_files`` reads any other file, each in one task.
    """
    options = {"ignoreSurroundingSpaces": "false", "nullValue": ""}
    if schema is None or whole_files:
        reader = spark.read.format("xml").option("rowTag", row_tag).options(**options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    parts = spark.read.option("lineSep", f"</{row_tag}>").text(path)
    # An element without content has no closing tag: several can precede the one that ends the part.
    start = rf"""<{re.escape(row_tag)}(?:\s(?:[^"'>]|"[^"]*"|'[^']*')*?)?"""
    elements = F.regexp_extract_all("value", F.lit(f"(?s){start}/>|{start}>.*"), F.lit(0))
    element = F.explode(elements).alias("element")
    closed = F.when(F.col("element").rlike(f"^{start}/>$"), F.col("element"))
    closed = closed.otherwise(F.concat("element", F.lit(f"</{row_tag}>")))
    return parts.select(element).select(F.from_xml(closed, schema, options).alias("row")).select("row.*")


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet folder (or glob such as ``root/*/*.parquet``) with its stored schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_lake_table(
    spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Current contents of a mutable lake table stored at ``path`` in ``fmt``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_uri(spark: SparkSession, root: str, dataset: str, fmt: str = "parquet") -> DataFrame:
    """A dataset at ``<root>/<dataset>`` on any Hadoop file system URI.

    ``s3a://``, ``abfss://``, ``wasbs://``, ``gs://``, a mounted path and ``file://`` all go
    through the same reader; the scheme only selects the file-system connector.
    """
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{dataset}")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table with the types declared in its definition."""
    return spark.table(name)

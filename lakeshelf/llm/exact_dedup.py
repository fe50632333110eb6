"""Exact duplicate documents, found by comparing lists of verified chunk identifiers.

A text is cut into chunks where its content says so: at the first sentence mark after
``MIN_CHUNK`` characters. Each different chunk travels once, to be compared in full with the
chunks of the same hash; after that a hash identifies its chunk. Documents are then compared
by their ordered identifier lists, so long texts move no further.

Texts are equal if they are identical without white space; null counts as empty. Rows that
share a doc_id count as the same document and share its fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.components import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHUNK = 512
MAX_CHUNK = 4096
CHUNK = rf"(?s).{{{MIN_CHUNK},{MAX_CHUNK}}}?[.!?。！？]|.{{1,{MAX_CHUNK}}}"


def normalised(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def text_digest(text: Column) -> Column:
    """The SHA-256 of the normalised text, in hexadecimal digits."""
    return F.sha2(normalised(text).cast("binary"), 256)


def chunks(text: Column) -> Column:
    """The content-defined chunks of a normalised text, in order."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def duplicate_groups(df: DataFrame, chunk_hash=F.xxhash64) -> DataFrame:
    """Per row of ``df (doc_id, text, ...)``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.

    Of equal texts, the one with the most characters in its original form stays, then the one
    with the smallest doc_id. A chunk whose hash is not its own is identified by hash and text.
    """
    text = normalised(F.col("text"))
    parts = df.select("doc_id", F.posexplode(chunks(text)).alias("at", "chunk")).withColumn(
        "hash", chunk_hash("chunk")
    )
    different = parts.select("hash", "chunk").distinct()
    shared = different.groupBy("hash").count().where("count > 1").select("hash")
    collided = [row.hash for row in shared.collect()]  # none expected below billions of chunks

    def identifier(chunk: Column) -> Column:
        name = chunk_hash(chunk)
        text = F.when(F.array_contains(F.lit(collided), name), chunk) if collided else F.lit(None)
        return F.struct(name.alias("hash"), text.cast("string").alias("text"))

    documents = saved(
        df.select(
            "doc_id",
            F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
            text_digest(F.col("text")).alias("text_sha256"),
            F.transform(chunks(text), identifier).alias("recipe"),
        )
    )
    groups = saved(  # read back, so that the join can split the rows of a large group
        documents.groupBy("recipe").agg(
            F.count("*").alias("group_size"),
            F.min(F.struct((-F.col("n_chars")).alias("n"), "doc_id"))["doc_id"].alias("keep_id"),
        )
    )
    return documents.join(groups, "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicate groups of all documents."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Shards of near-equal bytes that keep copies of a text together.

Texts are dealt to ``BUCKETS`` ordered buckets by hash, so all copies of a text share one.
The buckets are the atomic groups of a minimax contiguous partition: a binary search finds
the smallest shard capacity that a greedy pass over the bucket sizes can meet, and the cuts
are then placed, under that capacity, where they leave the shards most alike.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHARDS = 16
#: Atomic groups; their sizes are all that the job's driver sees.
BUCKETS = 1 << 16
#: Parts into which each shard's rows are dealt to be numbered.
CELLS = 256


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which ``shards`` contiguous runs can hold all sizes."""
    low, high = max([-(-sum(sizes) // shards), *sizes]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if _runs_needed(sizes, middle)[0] <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def _runs_needed(sizes: list[int], capacity: int) -> list[int]:
    """For each start, how many runs the greedy pass needs for the sizes from there on."""
    needed, end, held = [0] * (len(sizes) + 1), len(sizes), 0
    for start in range(len(sizes) - 1, -1, -1):
        held += sizes[start]
        while held > capacity:
            end -= 1
            held -= sizes[end]
        needed[start] = needed[end] + 1
    return needed


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard after the first.

    Every shard keeps within the smallest capacity; among such cuts, each is placed nearest
    to an equal share of what is left.
    """
    capacity = smallest_capacity(sizes, shards)
    needed = _runs_needed(sizes, capacity)
    upto = [0, *accumulate(sizes)]
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        share = (upto[-1] - upto[start]) / (left + 1)
        end = start
        while end < len(sizes) and upto[end + 1] - upto[start] <= capacity:
            if needed[end] <= left and abs(upto[end + 1] - upto[start] - share) > abs(
                upto[end] - upto[start] - share
            ):
                break
            end += 1
        start = end
        cuts.append(start)
    return cuts


def shard_by_bytes(df: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` for every row of
    ``df (doc_id, text, ...)``.

    ``size`` is the text's UTF-8 bytes plus one (null: one). ``slot`` numbers a shard's rows
    without gaps from 0, by parts of doc_id hash and by doc_id, so that no task numbers a
    whole shard. ``law`` is ``bytes``; ``grown_shard`` is null under it.
    """
    text = F.coalesce("text", F.lit(""))
    rows = df.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BUCKETS)).cast("int").alias("bucket"),
        F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(CELLS)).cast("int").alias("cell"),
    )
    sizes = [0] * BUCKETS
    for bucket, size in rows.groupBy("bucket").agg(F.sum("size")).collect():
        sizes[bucket] = size
    cuts = cut_points(sizes, shards)
    shard = sum((F.when(F.col("bucket") >= cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    placed = rows.withColumn("shard", shard.cast("int"))
    parts = placed.groupBy("shard", "cell").count()
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")
    )
    order = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("at", F.row_number().over(order) - 1)
        .join(F.broadcast(parts), ["shard", "cell"])  # shards x CELLS rows at most
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("at")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_by_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Packing of tokenised documents into training sequences of a fixed length.

Only documents longer than a sequence are cut; their first piece takes the remainder, so all
others fill a sequence each. Pieces are placed by minimum bin slack: for each sequence, a
subset-sum program over the lengths still available (a bitset of reachable sums) finds the
fullest combination, which is then removed. Pieces of one length are alike, so the search
runs over counts per length, at most one for each length, and a combination is used as often
as its lengths allow. Where each piece goes then follows from its number among the pieces of
its length.

Null text is packed like empty text: its end token only.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakeshelf.llm.bpe import byte_letters
from lakeshelf.llm.components import saved
from lakeshelf.llm.texts import read_vocabulary

BYTE_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_TOKEN = 2
#: How the vocabulary splits text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=1)
def byte_encoding(vocabulary: str) -> tiktoken.Encoding:
    """The encoder of a byte-level tokenizer file; its special tokens count in texts too."""
    spec = json.loads(vocabulary)
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def _whole_encoder(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of a text. The fast encoder gives up on very long white space; the tokenizers
    library, which gives the same ids, does not."""
    try:
        return byte_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_whole_encoder(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)


def pieces(df: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """The pieces of every document of ``df (doc_id, text, ...)``: ``doc_id, piece, start,
    length, ids_crc32``, with ``part, rank`` that number the pieces of one length within a
    task, and ``ids`` (little-endian 32-bit integers) if asked for."""
    def cut(batches):
        seen, part = Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(text.as_py() or "", vocabulary), END_TOKEN).astype("<u4")
                total = len(ids)
                start, number = 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    data = ids[start : start + length].tobytes()
                    rows.append(
                        (doc_id, number, start, length, zlib.crc32(data), part, seen[length])
                        + ((data,) if with_ids else ())
                    )
                    seen[length] += 1
                    start, number = start + length, number + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(columns)],
                [name for name, _ in columns],
            )

    columns = [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("part", pa.int32()), ("rank", pa.int64()),
    ] + [("ids", pa.binary())] * with_ids
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"
    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, schema + ", ids binary" * with_ids
    )


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination of available lengths, the longest among them, that leaves least slack."""
    longest = max(counts)
    room, reach, steps = capacity - longest, 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left, copies = min(counts[length] - (length == longest), room // length), 1
        while left > 0 and not reach >> room:
            copies = min(copies, left)
            steps.append((length, copies, reach))
            reach |= reach << (length * copies) & mask
            left, copies = left - copies, copies * 2
        if reach >> room:
            break
    chosen, total = Counter({longest: 1}), reach.bit_length() - 1
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return dict(chosen)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """``(length, first, last, copies, sequence, offset)``: pieces number ``first`` to ``last``
    of a length go to the sequences from ``sequence`` on, ``copies`` in each, from ``offset``.
    """
    counts = {length: n for length, n in counts.items() if n}
    used, rows, sequence = Counter(), [], 0
    while counts:
        chosen = fullest(counts, capacity)
        times = min(counts[length] // copies for length, copies in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            taken = copies * times
            rows.append((length, used[length], used[length] + taken - 1, copies, sequence, offset))
            used[length] += taken
            counts[length] -= taken
            offset += length * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    return rows


def pack(cut: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``cut`` (of :func:`pieces`) with ``sequence_id`` and ``offset`` instead of the numbering.

    The lengths of all pieces count; the plan holds a few rows for each length.
    """
    cut = saved(cut)
    tallies = cut.groupBy("length", "part").count()
    totals = {n: total for n, total in tallies.groupBy("length").agg(F.sum("count")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tallies.select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    places = cut.sparkSession.createDataFrame(
        plan(totals, capacity), "length long, first long, last long, copies long, sequence long, at long"
    )
    number = F.col("number") - F.col("first")
    return (
        cut.join(firsts, ["length", "part"])
        .withColumn("number", F.col("before") + F.col("rank"))
        .join(F.broadcast(places), "length")
        .where("number BETWEEN first AND last")
        .select(
            *[c for c in cut.columns if c not in ("part", "rank")],
            (F.col("sequence") + F.floor(number / F.col("copies"))).alias("sequence_id"),
            (F.col("at") + number % F.col("copies") * F.col("length")).alias("offset"),
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids`` of every sequence, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )


def pack_documents(df: DataFrame) -> DataFrame:
    return pack(pieces(df, read_vocabulary(BYTE_VOCABULARY)))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens: the place of every piece."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))

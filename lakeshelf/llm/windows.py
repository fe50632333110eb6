"""Training windows with little padding: tokenised documents by best-fit decreasing.

A document longer than a window is first cut into full windows, which need no search. What is
left of it, and every shorter document, is placed by length, longest first, into the open window
that it fills best; only where none has room is a new one opened. A segment tree over the
remaining capacities finds that window in a few steps.

Pieces of one length are alike, and so are windows with the same room, so the search places whole
runs of them at a time. Its input is one count for each length and its output a few rows for each,
however many documents there are. Where a piece goes then follows from its number among the pieces
of its length.

Null text is packed like empty text: its end token only. Rows that share a doc_id are packed each.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.bpe import WORD_VOCABULARY, encoded_texts, pair_encoder
from lakeshelf.llm.components import saved
from lakeshelf.llm.texts import read_vocabulary

WINDOW_TOKENS = 4096
END_TOKEN = 2
#: Text whose new words are encoded together. More would be a little faster and take more memory.
ENCODE_EVERY_BYTES = 4 << 20

_PIECE = {
    "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
    "doc_tokens": pa.int64(), "part": pa.int32(), "rank": pa.int64(),
}
_PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, rank long"
_PLACED_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def pieces(df: DataFrame, vocabulary: str, capacity: int = WINDOW_TOKENS) -> DataFrame:
    """The pieces of every document of ``df (doc_id, text, ...)``, numbered within their task
    among those of the same length (``part, rank``)."""

    def cut(batches):
        seen, part = Counter(), TaskContext.get().partitionId()
        for group in encoded_texts(batches, pair_encoder(vocabulary), ENCODE_EVERY_BYTES):
            rows = []
            for doc_id, parts in group:
                ids = np.concatenate([*parts, [END_TOKEN]]).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    length = len(piece)
                    rows.append((doc_id, start, length, zlib.crc32(piece), len(ids), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(_PIECE.values())], list(_PIECE)
            )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECE_SCHEMA)


class OpenWindows:
    """Runs of alike windows by the room they have left, under a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, first: int, count: int) -> None:
        self.runs[room].append((first, count))
        node = room + self.leaves
        while node and not self.filled[node]:
            self.filled[node] = 1
            node //= 2

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].pop()
        if not self.runs[room]:
            node = room + self.leaves
            self.filled[node] = 0
            while node > 1 and not self.filled[node ^ 1]:
                node //= 2
                self.filled[node] = 0
        return run

    def tightest(self, length: int) -> int | None:
        """The least room of an open window that holds ``length`` tokens."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:  # everything right of a right child is the parent's business
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.leaves


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go: rows of ``length, first, copies, sequence, offset``.

    Pieces of a length from number ``first`` on go to the sequences from ``sequence`` on,
    ``copies`` to each, from ``offset``, up to the next row of that length.
    """
    windows, opened, rows = OpenWindows(capacity), 0, []
    for length in sorted(counts, reverse=True):
        number, left = 0, counts[length]
        while left:
            room = windows.tightest(length)
            if room is None:
                new = -(-left // (capacity // length))
                windows.add(capacity, opened, new)
                opened, room = opened + new, capacity
            first, count = windows.take(room)
            copies = min(room // length, left)
            used = min(count, left // copies)
            rows.append((length, number, copies, first, capacity - room))
            windows.add(room - copies * length, first, used)
            if used < count:
                windows.add(room, first + used, count - used)
            number, left = number + copies * used, left - copies * used
    return np.array(rows, np.int64).reshape(-1, 5)


def pack(cut: DataFrame, capacity: int = WINDOW_TOKENS) -> DataFrame:
    """``cut`` (of :func:`pieces`) with ``sequence_id`` and ``offset`` instead of the numbering."""
    cut = saved(cut)
    tallies = cut.groupBy("length", "part").count()
    totals = dict(tallies.groupBy("length").agg(F.sum("count")).collect())  # one row per length
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = tallies.select(
        "length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    rows = plan(totals, capacity)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    begins = rows[:, 0] << 48 | rows[:, 1]

    def place(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = rows[np.searchsorted(begins, length << 48 | number, side="right") - 1]
            window, slot = np.divmod(number - row[:, 1], row[:, 2])
            placed = [pa.array(row[:, 3] + window), pa.array(row[:, 4] + slot * length)]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + placed, [*list(_PIECE)[:5], "sequence_id", "offset"]
            )

    number = (F.col("earlier") + F.col("rank")).alias("number")
    return (
        cut.join(earlier, ["length", "part"]).select(*list(_PIECE)[:5], number).mapInArrow(place, _PLACED_SCHEMA)
    )


def document_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in windows of 4,096 tokens: the place of every piece."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(pieces(documents, read_vocabulary(WORD_VOCABULARY)))

"""Mining of collocations: phrases of two to four words that occur together unusually often.

Counts are estimated from streams instead of tables in memory. Every task lists the words, pairs
and windows of up to four words in its texts, each distinct one once, in sorted and compressed
blocks. The blocks of all tasks that begin alike meet in one task, which sorts them together and
reads the counts of all phrases off in one pass. The frequent phrases are then read in two orders:
sorted by how they begin they meet the counts of their left parts, sorted by how they end those of
their right parts, each time by a merge join of two sorted streams.

A-Z count as a-z. Words end at a space or tab; phrases do not reach over ``.,;:!?`` or line
ends. Null text has no words, and texts without a language share the language ``und``. Repeated
rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.components import saved
from lakeshelf.llm.texts import WordIndex, slices

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is dropped where one that contains it is at least this share as frequent, in percent.
COVERED_PERCENT = 80
SCORE_SCALE = 2_000_000
TOP = 2000
UNKNOWN = "und"

#: Words whose windows are counted together within a task.
WINDOW_WORDS = 1 << 20
#: Bytes of text whose windows are sorted together after they were dealt.
BUCKET_BYTES = 2 << 20
#: Buckets that one task goes through, one after the other.
TASK_BUCKETS = 32

_BREAK = b"."
_LETTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
_BLOCK = "bucket long, lang string, words binary, counts binary"
_COUNT = "lang string, phrase string, n long"


def _runs(table: np.ndarray) -> np.ndarray:
    """Where a row of a sorted table differs from the one before."""
    return np.flatnonzero(np.append(True, (table[1:] != table[:-1]).any(axis=1))[: len(table)])


def _sorted(table: np.ndarray) -> np.ndarray:
    """The order of rows of four word numbers."""
    return np.lexsort((table[:, 2] << 32 | table[:, 3], table[:, 0] << 32 | table[:, 1]))


def _windows(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct phrases of a text in rows of four word numbers (0: none), and their counts.

    ``parts`` hold word numbers; 0 stands for a break. Single words and pairs have rows of their
    own; longer phrases are listed as windows of four words, or of three where no fourth follows.
    """
    ids = np.concatenate([*parts, np.zeros(MAX_WORDS, np.int32)]).astype(np.int64)
    columns = [ids[: 1 - MAX_WORDS]]
    for step in range(1, MAX_WORDS):
        columns.append(np.where(columns[-1] > 0, ids[step : len(ids) - MAX_WORDS + 1 + step], 0))
    table = np.stack(columns, axis=1)[columns[0] > 0]
    table = table[_sorted(table)]
    found = []
    for size, least in ((1, 0), (2, 1), (MAX_WORDS, 2)):
        rows = table[table[:, least] > 0]
        starts = _runs(rows[:, :size])
        short = np.zeros((len(starts), MAX_WORDS), np.int64)
        short[:, :size] = rows[starts, :size]
        found.append((short, np.diff(np.append(starts, len(rows)))))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


class _Tally:
    """The phrases of a task's texts, language by language."""

    def __init__(self, buckets: int):
        self.buckets = buckets
        self.reset()

    def reset(self) -> None:
        self.words, self.parts, self.size = WordIndex(), {}, 0
        self.words[_BREAK]  # number 0

    def add(self, lang: str, data: bytes) -> None:
        parts = self.parts.setdefault(lang, [])
        for part in slices(data.lower().translate(_LETTERS)):
            parts.append(self.words.numbers(part.replace(_BREAK, b" . ").split()))
            self.size += len(parts[-1])
        parts.append(np.zeros(1, np.int32))

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """One row per bucket: its phrases word by word, column after column, and their counts.

        Phrases with the same first three words share a bucket. However often a phrase occurs, a
        task lists it once.
        """
        names = pa.array(list(self.words), pa.binary())
        digests = np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64)
        pack = zstandard.ZstdCompressor().compress
        for lang, parts in self.parts.items():
            table, counts = _windows(parts)
            deal = np.full(len(table), xxhash.xxh64_intdigest(lang.encode()), np.uint64)
            for column in table.T[:3]:
                deal = (deal ^ digests[column]) * np.uint64(0x9E3779B97F4A7C15)
                deal ^= deal >> np.uint64(29)
            bucket = (deal % np.uint64(self.buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            starts = _runs(bucket[order, None])
            groups = np.split(order, starts[1:]) if len(order) else []
            numbers = np.concatenate([np.zeros(0, np.int64), *(table[rows].T.ravel() for rows in groups)])
            ends = np.append(starts, len(order)) * MAX_WORDS
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), names.take(pa.array(numbers)))
            texts = pc.binary_join(lists, b" ") if groups else []
            for rows, text in zip(groups, texts, strict=True):
                yield _batch([(bucket[rows[0]], lang, pack(text.as_buffer()), pack(counts[rows]))], _BLOCK)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    names, types = zip(*(field.split(" ") for field in schema.split(", ")), strict=True)
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types, strict=True)], list(names))


def _counted(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """Phrases with their counts from blocks that arrive sorted by bucket and language; the words
    of each language are summed under a null phrase."""
    unpack = zstandard.ZstdDecompressor().decompress
    totals, key, texts, counts = {}, None, [], []
    for batch in batches:
        for bucket, lang, text, count in zip(*batch.columns, strict=True):
            if key != (bucket, lang):
                yield _phrases(key, texts, counts, totals, min_count)
                key, texts, counts = (bucket, lang), [], []
            texts.append(unpack(text.as_buffer()))
            counts.append(np.frombuffer(unpack(count.as_buffer()), np.int64))
    yield _phrases(key, texts, counts, totals, min_count)
    yield _batch([(lang, None, n) for lang, n in totals.items()], _COUNT)


def _phrases(
    key: tuple | None, texts: list[bytes], counts: list[np.ndarray], totals: dict[str, int], min_count: int
) -> pa.RecordBatch:
    """The phrases of a bucket that occur ``min_count`` times."""
    if key is None:
        return _batch([], _COUNT)
    lang, out = key[1].as_py(), []
    words = pc.split_pattern(pa.array(texts, pa.large_binary()), b" ").flatten().dictionary_encode()
    names = words.dictionary
    numbers = np.asarray(words.indices, np.int64) + 1
    numbers[numbers == names.index(_BREAK).as_py() + 1] = 0
    ends = np.cumsum([len(n) for n in counts]) * MAX_WORDS
    table = np.concatenate([part.reshape(MAX_WORDS, -1) for part in np.split(numbers, ends[:-1])], axis=1).T
    order, count = _sorted(table), np.concatenate(counts)
    table, count = table[order], count[order]
    totals[lang] = totals.get(lang, 0) + int(count[table[:, 1] == 0].sum())
    whole = (table[:, 2] == 0) | (table[:, 3] > 0)  # a phrase in itself, not only a beginning
    for size, rows in ((MAX_WORDS, whole), (3, table[:, 2] > 0)):
        some, n = table[rows, :size], count[rows]
        if len(some):
            starts = _runs(some)
            sums = np.add.reduceat(n, starts)
            for row, total in zip(some[starts[sums >= min_count]], sums[sums >= min_count], strict=True):
                out.append((lang, b" ".join(names[i - 1].as_py() for i in row.tolist() if i).decode(), total))
    return _batch(out, _COUNT)


def phrase_counts(df: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, n`` of all phrases of one to four words that occur ``min_count`` times in
    ``df (text, lang, ...)``; the null phrases of a language add up to the number of its words."""
    size = df.agg(F.sum(F.octet_length("text"))).head()[0] or 0
    buckets = size // BUCKET_BYTES + 1

    def tally(batches):
        found = _Tally(buckets)
        for batch in batches:
            for text, lang in zip(*batch.columns, strict=True):
                if text.is_valid:
                    found.add(lang.as_py() if lang.is_valid else UNKNOWN, text.as_buffer().to_pybytes())
                if found.size >= WINDOW_WORDS:
                    yield from found.blocks()
                    found.reset()
        yield from found.blocks()

    dealt = df.select("text", "lang").mapInArrow(tally, _BLOCK).repartition(buckets // TASK_BUCKETS + 1, "bucket")
    return dealt.sortWithinPartitions("bucket", "lang").mapInArrow(lambda rows: _counted(rows, min_count), _COUNT)


def collocations(df: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at the cut that holds it together
    worst, and the score is 2,000,000 * a / (l + r), rounded down. A phrase is left out if a
    longer one contains it in at least 80 % of its places; looking one word further to each side
    is enough, as every longer phrase contains one of those at least as often.
    """
    counts = saved(phrase_counts(df, min_count))
    known = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    phrases = known.select("lang", "phrase", F.col("n").alias("a"), words.alias("words")).where(F.size("words") > 1)

    def joined(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1))).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
        joined(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"),
    )
    by_start = known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    by_end = known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr(f"a * CAST({SCORE_SCALE} AS DECIMAL(18, 0)) div (l + r)")
    scored = (
        cuts.join(by_start.hint("merge"), ["lang", "left"])
        .join(by_end.hint("merge"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    shorter = F.array(joined(F.lit(1), F.size("words") - 1), joined(F.lit(2), F.size("words") - 1))
    longer = (
        phrases.where(F.size("words") > 2)
        .select("lang", F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    )
    free = F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(3,0)") < F.col("a") * F.lit(COVERED_PERCENT).cast("decimal(3,0)"))
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (
        scored.join(longer.hint("merge"), ["lang", "phrase"], "left").where(free)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))

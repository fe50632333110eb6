"""Quality rules whose thresholds follow the texts of each language and source.

Every text is measured once. A base rule rejects texts of fewer than ten words and texts that
repeat themselves. For the rest, mergeable quantile sketches of each measure are kept for each
language and source, and a text is rejected if a measure lies far outside the middle of its
group. A sketch counts values in buckets of ``WIDTH`` relative width: sketches merge by adding
counts, in any order and with the same result. The sketch of its language is merged into each
group's with a fixed weight, so its influence fades as the group grows; all texts are merged
into each language's likewise.

Null languages and sources are groups of their own. Null text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.components import saved
from lakeshelf.llm.texts import WordIndex

SYMBOLS = b"#*$%&|<>"
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20
#: Relative width of a sketch bucket, the bucket of zeros, and the number of texts that the
#: language counts as in each of its groups.
WIDTH, NO_VALUE, PRIOR_TEXTS = 0.02, -10_000, 200
#: A measure may leave the median by this many times the distance from there to the outer
#: quantile, which counts as at least the given share of the median plus the given amount.
REACH, OUTER = 4.0, 0.25
#: Ranges widen by this over the root of the word count, as short texts vary more.
SHORT_TEXT_SLACK = 2.0
MEASURES = {"symbols_per_word": (0.0, 0.02), "letters_per_word": (0.06, 0.0), "repeated_lines_per_word": (0.0, 0.005)}


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of five words that occur twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    numbers = WordIndex().numbers(words).astype(np.uint64)
    windows = [numbers[i : n + i] for i in range(WINDOW)]
    code = np.zeros(n, np.uint64)
    for part in windows:
        code = (code ^ part) * np.uint64(0x9E3779B97F4A7C15)
        code ^= code >> np.uint64(29)
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    if not same.any():
        return 0
    if any((part[order[1:]] != part[order[:-1]])[same].any() for part in windows):
        seen = {}  # two different windows share a code: compare the windows themselves
        ids = np.array([seen.setdefault(w, len(seen)) for w in zip(*windows, strict=True)])
        repeated = np.bincount(ids)[ids] > 1
    else:
        repeated = np.zeros(n, bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(WINDOW):
        covered[i : n + i] |= repeated
    return int(covered.sum())


def measure(data: bytes) -> tuple[int, int, int, int, int]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text."""
    words = data.split()
    inside = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(inside.decode()),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(df: DataFrame) -> DataFrame:
    """``doc_id, lang, source``, the counts of :func:`measure` and ``base_failed``."""

    def count(batches):
        for batch in batches:
            rows = [measure(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:3] + [pa.array([r[i] for r in rows], pa.int64()) for i in range(5)],
                ["doc_id", "lang", "source", *_COUNTS],
            )

    counts = ", ".join(f"{name} long" for name in _COUNTS)
    columns = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"]
    return df.select(*columns).mapInArrow(
        count, f"doc_id long, lang string, source string, {counts}"
    ).withColumn(
        "base_failed",
        F.expr(f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"),
    )


def sketches(values: DataFrame) -> DataFrame:
    """``lang, source, measure`` and three sketches, lists of ``bucket, n``: ``own`` of the
    group, ``language`` of its language and ``overall`` of all texts."""
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / F.log(F.lit(1 + WIDTH)))).otherwise(NO_VALUE)
    fine = saved(values.groupBy("lang", "source", "measure", bucket.alias("bucket")).agg(F.count("*").alias("n")))

    def merged(name: str, *keys: str) -> DataFrame:
        counts = fine.groupBy(*keys, "measure", "bucket").agg(F.sum("n").alias("n"))
        return counts.groupBy(*keys, "measure").agg(F.collect_list(F.struct("bucket", "n")).alias(name))

    overall = F.broadcast(merged("overall"))  # a row for each measure
    wider = merged("language", "lang").join(overall, "measure").withColumnsRenamed({"lang": "of", "measure": "by"})
    same = F.col("lang").eqNullSafe(F.col("of")) & (F.col("measure") == F.col("by"))
    return merged("own", "lang", "source").join(wider, same).drop("of", "by")


def quartiles(own: list[dict], language: list[dict], overall: list[dict]) -> list[float]:
    """Lower quantile, median and upper quantile of a group. All texts count as ``PRIOR_TEXTS``
    more texts of the language, and the language as so many more texts of the group."""
    weights: dict[int, float] = {}
    for sketch in (overall, language, own):
        share = PRIOR_TEXTS / (sum(weights[b] for b in sorted(weights)) or 1)
        weights = {b: n * share for b, n in weights.items()}
        for entry in sketch:
            weights[entry["bucket"]] = weights.get(entry["bucket"], 0) + entry["n"]
    buckets = np.array(sorted(weights))
    upto = np.cumsum([weights[b] for b in buckets.tolist()])
    at = buckets[np.searchsorted(upto, np.array([OUTER, 0.5, 1 - OUTER]) * upto[-1])]
    return np.where(at == NO_VALUE, 0.0, (1 + WIDTH) ** (at - 0.5)).tolist()


def limits(sketch: DataFrame) -> DataFrame:
    """``lang, source`` and the lowest and highest allowed value of each measure."""

    def find(batches):
        for batch in batches:
            found = [quartiles(*(column.as_py() for column in row)) for row in zip(*batch.columns[3:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:3] + [pa.array([q[i] for q in found], pa.float64()) for i in range(3)],
                ["lang", "source", "measure", "q1", "q2", "q3"],
            )

    quantiles = sketch.select("lang", "source", "measure", "own", "language", "overall").mapInArrow(
        find, "lang string, source string, measure string, q1 double, q2 double, q3 double"
    )
    floor = F.lit(0.0)
    for name, (share, amount) in MEASURES.items():
        floor = F.when(F.col("measure") == name, share * F.col("q2") + amount).otherwise(floor)
    ranges = quantiles.select(
        "lang", "source", "measure",
        (F.col("q2") - REACH * F.greatest(F.col("q2") - F.col("q1"), floor)).alias("low"),
        (F.col("q2") + REACH * F.greatest(F.col("q3") - F.col("q2"), floor)).alias("high"),
    )
    return ranges.groupBy("lang", "source").agg(
        *[
            F.max(F.when(F.col("measure") == name, F.col(side))).alias(f"{name}_{side}")
            for name in MEASURES
            for side in ("low", "high")
        ]
    )


def judged(df: DataFrame) -> DataFrame:
    """All rows of ``df (doc_id, text, lang, source, ...)`` with their counts, ``base_failed``
    and the verdict ``kept``."""
    rows = saved(measured(df))
    n_words = F.greatest("n_words", F.lit(1))
    per_word = {
        "symbols_per_word": F.col("n_symbols") / n_words,
        "letters_per_word": F.col("word_chars") / n_words,
        "repeated_lines_per_word": F.col("n_dup_lines") / n_words,
    }
    pairs = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), v.alias("value")) for m, v in per_word.items()]))
    values = rows.where("NOT base_failed").select("lang", "source", pairs.alias("m")).select("lang", "source", "m.*")
    ranges = saved(limits(sketches(values)))
    sides = [c for c in ranges.columns if c.endswith(("_low", "_high"))]
    usual = ranges.select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), F.struct(*sides).alias("usual")
    )
    match = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    out = rows.join(usual, match, "left")  # groups whose texts all fail the base rule have no range
    fits = ~F.col("base_failed")
    for name, value in per_word.items():
        low, high = F.col(f"usual.{name}_low"), F.col(f"usual.{name}_high")
        slack = SHORT_TEXT_SLACK * (high - low) / F.sqrt(n_words)
        fits = fits & value.between(low - slack, high + slack)
    return out.select("doc_id", *_COUNTS, "base_failed", F.coalesce(fits, F.lit(False)).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return judged(spark.read.parquet(f"{data_dir}/documents.parquet"))

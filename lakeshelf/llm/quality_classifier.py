"""Document quality by ordinal regression on graded ratings.

A cumulative-link model: one weight for each hashed text feature, shared by all grades, and
ordered thresholds between the grades. It gives an expected grade and the probability of the
top grade, by which documents are selected. Features count by the evidence for them: each is
scaled by how much more often it occurs on one side of the top grade than on the other, so
that a few telling words outweigh the many neutral ones of a long text. Grades follow from the labels: 2 for good and
harmless texts, 1 where either fault is found, 0 for both.

The model is fitted on ``MAX_LABELLED`` labelled documents at most, those with the smallest
hash of doc_id. Texts without a word get grade 0 and are not kept. Labels with nulls are
ignored; without any label every other text is kept.
"""

from __future__ import annotations

import zlib
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.texts import slices

TOP_GRADE = 2
FEATURES = 1 << 18
MAX_LABELLED = 10_000
#: Features found in a smaller share of the labelled documents, or in fewer, are left out.
MIN_SHARE, MIN_DOCUMENTS = 0.002, 3
STEPS, RATE, RIDGE = 400, 1.0, 1.0
KEEP_PROBABILITY = 0.5
MARKS = b"!%$&#*|.,;:?<>"
#: Bytes of a word stem, and how many different words of a text must share one to be noted.
STEM_BYTES, STEM_SHARED_BY = 5, (2, 3, 5)
MAX_REMEMBERED = 300_000


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def top_probability(self, score: float) -> float:
        return float(1 - _logistic(self.thresholds[-1] - score))

    def expected_grade(self, score: float) -> float:
        return float((1 - _logistic(self.thresholds - score)).sum())


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _hashed(name: bytes) -> int:
    return zlib.crc32(name) % FEATURES


class WordFeatures(dict):
    """The hashed features of each word: its letters, the marks after it, and capitals."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        stem = word.rstrip(MARKS)
        found = [_hashed(stem.lower())] if stem else []
        if len(stem) < len(word):
            found.append(_hashed(b"\0marks " + word[len(stem) :]))
        if len(stem) > 1 and stem.isupper():
            found.append(_hashed(b"\0capitals"))
        self[word] = features = tuple(found)
        return features


def text_features(data: bytes, words: WordFeatures) -> set[int]:
    """The features of a whole text, each once: those of its words, the stems that several of
    its words share, and how much it repeats."""
    different, total, repeated = set(), 0, 0
    for part in slices(data):
        found = part.split()
        different.update(found)
        total += len(found)
        repeated += sum(map(bytes.__eq__, found, found[1:]))
    if not total:
        return set()
    if len(words) > MAX_REMEMBERED:
        words.clear()
    features = set().union(*map(words.__getitem__, different))
    bare = {word.rstrip(MARKS).lower() for word in different}
    stems = Counter(word[:STEM_BYTES] for word in bare if len(word) > STEM_BYTES)
    for stem, shared in stems.items():
        if shared >= STEM_SHARED_BY[0]:
            features.update(_hashed(b"\0stem %d " % n + stem) for n in STEM_SHARED_BY if shared >= n)
    features.add(_hashed(b"\0again %d" % (10 * (total - len(different)) // total)))
    features.add(_hashed(b"\0doubled %d" % (10 * repeated // total)))
    return features


def _evidence(features: np.ndarray, in_top: np.ndarray, top: np.ndarray, n: int) -> np.ndarray:
    """How far each feature's share of top-grade texts is from that of the others, as the size
    of the logarithm of their ratio."""
    inside, outside = np.bincount(features, in_top, n), np.bincount(features, ~in_top, n)
    ratio = (inside + 0.5) / (top.sum() + 1) / ((outside + 0.5) / ((~top).sum() + 1))
    return np.abs(np.log(ratio))


def fit(rows: list[tuple[int, np.ndarray]]) -> Model:
    """Fit weights and thresholds to (grade, features) by adaptive gradient descent."""
    weights, thresholds = np.zeros(FEATURES), np.full(TOP_GRADE, -30.0)
    if not rows:
        return Model(weights, thresholds)
    grades = np.array([grade for grade, _ in rows])
    owner = np.repeat(np.arange(len(rows)), [len(f) for _, f in rows])
    features = np.concatenate([f for _, f in rows])
    documents = np.bincount(features, minlength=FEATURES)
    common = documents >= max(MIN_DOCUMENTS, MIN_SHARE * len(rows))
    owner, features = owner[common[features]], features[common[features]]
    names, features = np.unique(features, return_inverse=True)
    scale = _evidence(features, grades[owner] == TOP_GRADE, grades == TOP_GRADE, len(names))

    n, w, cuts = len(rows), np.zeros(len(names)), np.linspace(-2, 0, TOP_GRADE)
    moved_w, moved_cuts = np.full(len(names), 1e-8), np.full(TOP_GRADE, 1e-8)
    for _ in range(STEPS):
        score = np.bincount(owner, (w * scale)[features], n)
        below = _logistic(np.append(cuts, np.inf)[grades] - score)
        below[grades == TOP_GRADE] = 1
        under = _logistic(np.insert(cuts, 0, -np.inf)[grades] - score)
        under[grades == 0] = 0
        chance = np.maximum(below - under, 1e-9)
        slope = (scale * np.bincount(features, (1 - below - under)[owner], len(names)) + RIDGE * w) / n
        up, down = below * (1 - below) / chance, under * (1 - under) / chance
        pull = np.array([down[grades == k + 1].sum() - up[grades == k].sum() for k in range(TOP_GRADE)]) / n
        moved_w += slope**2
        moved_cuts += pull**2
        w -= RATE * slope / np.sqrt(moved_w)
        cuts = np.sort(cuts - RATE * pull / np.sqrt(moved_cuts))
    weights[names] = w * scale
    return Model(weights, cuts)


def train(documents: DataFrame, labels: DataFrame) -> Model:
    """The model for ``documents (doc_id, text)`` with ``labels (doc_id, quality, toxic)``.

    Rows that share a doc_id count once: one text, and the lowest of the grades.
    """
    graded = labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).cast("int").alias("grade"))
    chosen = (
        graded.where(F.col("grade").between(0, TOP_GRADE) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )

    def features(batches):
        words = WordFeatures()
        for batch in batches:
            found = [sorted(text_features((t or "").encode(), words)) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))], ["doc_id", "grade", "features"]
            )

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # MAX_LABELLED rows
        .select(F.col("doc_id").cast("long"), "grade", "text")
        .mapInArrow(features, "doc_id long, grade int, features array<int>")
        .groupBy("doc_id", "grade").agg(F.min("features").alias("features"))
        .toArrow().sort_by("doc_id")
    )
    lists = rows["features"].combine_chunks()
    values, ends = np.asarray(lists.flatten()), np.asarray(lists.value_lengths()).cumsum()
    return fit(list(zip(rows["grade"].to_pylist(), np.split(values, ends[:-1]), strict=True)) if len(ends) else [])


def graded(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, expected_grade, top_probability, kept`` of every row."""

    def score(batches):
        words = WordFeatures()
        for batch in batches:
            rows = []
            for text in batch.column(1):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                if found := text_features(data, words):
                    total = model.weights[np.fromiter(found, np.int64, len(found))].sum()
                    top = model.top_probability(total)
                    rows.append((model.expected_grade(total), top, top >= KEEP_PROBABILITY))
                else:
                    rows.append((0.0, 0.0, False))
            types = (pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                ["doc_id", "expected_grade", "top_probability", "kept"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, expected_grade double, top_probability double, kept boolean"
    )


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document with a model fitted on the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return graded(documents, train(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))

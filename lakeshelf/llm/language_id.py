"""Language identification with a string kernel.

Two texts are compared by the runs of one to three characters that both hold (a blended
spectrum kernel on presence, normalised). A few training texts serve as Nyström landmarks;
one-versus-rest kernel ridge regression on the landmark features gives a score per language.
As the kernel is a product of presence vectors, landmarks and coefficients fold into one
matrix, and texts are scored by batched matrix products with it.

Texts without a letter are ``und`` with score 0, and so is everything if nothing could be
learned. Case, digits and marks do not count.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LONGEST_RUN = 3
#: Places that character runs are hashed to.
PLACES = 1 << 15
#: Training texts for each language and in all, by the smallest hash of doc_id; landmarks.
TEXTS_PER_LANGUAGE, MAX_TEXTS, LANDMARKS = 500, 4000, 256
RIDGE = 1e-4
UNKNOWN = "und"
BATCH = 64


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def presence(text: str | None) -> np.ndarray | None:
    """Which places the character runs of a text fill; None without a letter."""
    seen, found = np.zeros(PLACES, bool), False
    for start in range(0, len(text or ""), 1 << 20):
        part = text[max(start - LONGEST_RUN, 0) : start + (1 << 20)].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), "<u4")
        letter = _letters()[codes]
        if not letter.any():
            continue
        found = True
        codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])].astype(np.uint64)
        run = np.zeros(len(codes), np.uint64)
        for length in range(LONGEST_RUN):
            run = run[: len(codes) - length] * np.uint64(0x110001) + codes[length:] + np.uint64(1)
            seen[(run * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)] = True
    return seen if found else None


def fit(languages: list[str], rows: np.ndarray) -> Model:
    """The model for presence vectors ``rows`` of texts in ``languages``."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((PLACES, 0), np.float32))
    rows = rows.astype(np.float32)
    rows /= np.sqrt(rows.sum(axis=1, keepdims=True))
    marks = rows[:LANDMARKS]
    size, axes = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = axes / np.sqrt(np.maximum(size, 1e-6)) @ axes.T
    features = rows @ marks.T @ root
    target = np.where(np.array(languages)[:, None] == names, 1.0, -1.0)
    normal = features.T @ features + RIDGE * len(rows) * np.eye(len(marks))
    return Model(names, (marks.T @ (root @ np.linalg.solve(normal, features.T @ target))).astype(np.float32))


def train(examples: DataFrame) -> Model:
    """A model from ``examples (doc_id, text, lang)``, of which a bounded sample is read.

    Rows that share a doc_id and a language count as one text. Only ids with the smallest hashes,
    about twice as many as wanted, are ranked, so that a common language meets in no one task.
    """
    named = examples.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
    sizes = named.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("n"))
    common = F.broadcast(sizes.orderBy(F.desc("n"), "lang").limit(MAX_TEXTS))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        named.join(common, "lang", "left")
        .where(place * F.coalesce("n", F.lit(0)) <= 2 * TEXTS_PER_LANGUAGE).drop("n").distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= TEXTS_PER_LANGUAGE)
        .orderBy("place", "lang")
        .limit(MAX_TEXTS)
    )

    def read(batches):
        for batch in batches:
            found = [presence(text) for text in batch.column(2).to_pylist()]
            packed = [None if x is None else np.packbits(x).tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(packed, pa.binary())], ["place", "lang", "places"])

    rows = (
        examples.select("doc_id", "text", "lang")
        .join(F.broadcast(chosen), ["doc_id", "lang"])  # MAX_TEXTS rows
        .select("place", "lang", "text")
        .mapInArrow(read, "place int, lang string, places binary")
        .where("places IS NOT NULL")
        .groupBy("place", "lang").agg(F.min("places").alias("places"))
        .collect()
    )
    rows.sort(key=lambda row: (row.place, row.lang, row.places))
    data = np.frombuffer(b"".join(row.places for row in rows), np.uint8).reshape(-1, PLACES // 8)
    return fit([row.lang for row in rows], np.unpackbits(data, axis=1))


def predicted(df: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``df (doc_id, text, ...)``."""

    def score(batches):
        block = np.zeros((BATCH, PLACES), np.float32)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for start in range(0, len(texts), BATCH):
                used = []
                for i, text in enumerate(texts[start : start + BATCH], start):
                    seen = presence(text) if model.languages else None
                    if seen is not None:
                        block[len(used)] = seen
                        used.append(i)
                rows = block[: len(used)]
                values = rows @ model.weights / np.sqrt(rows.sum(axis=1, keepdims=True))
                for i, row in zip(used, values, strict=True):
                    names[i] = model.languages[row.argmax()]
                    scores[i] = min(max((row.max() + 1) / 2, 0), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                ["doc_id", "lang_pred", "score"],
            )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, lang_pred string, score double"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents.where(~held_out))
    return predicted(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

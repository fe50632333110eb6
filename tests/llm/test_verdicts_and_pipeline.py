"""Verdicts and scores against plain formulas, and the whole pipeline on made-up documents."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeshelf.llm import language_id, quality_classifier, quality_rules, simhash
from lakeshelf.workspace import new_workspace

SCHEMA = "doc_id long, text string, lang string, source string, own_digest string"


def made_text(rng, words=120, stem="w"):
    return " ".join(f"{stem}{rng.randint(0, 400):03d}" for _ in range(words))


def test_only_the_usual_range_rejects_an_unusual_text(spark):
    """Made up: ordinary texts, and three that pass the base rule but look unlike the rest."""
    rng = random.Random(1)
    rows = [(i, made_text(rng)) for i in range(400)]
    unusual = {
        1000: " ".join("#" + w for w in made_text(rng).split()),
        1001: " ".join(w * 9 for w in made_text(rng).split()),
        1002: made_text(rng) + "\nyes" * 3 + "\n" + made_text(rng, 20) + "\nno\nso\nno\nso\nno\nso\nyes\nno",
    }
    df = spark.createDataFrame([*rows, *unusual.items()], "doc_id long, text string").selectExpr("*", "'en' AS lang", "'web' AS source")
    found = {r.doc_id: r for r in quality_rules.judged(df).collect()}
    assert not any(r.base_failed for r in found.values())
    assert {i for i, r in found.items() if not r.kept} == set(unusual)


def test_quartiles_are_near_the_exact_ones():
    rng = np.random.default_rng(5)
    values = rng.lognormal(1, 1, 20_000)
    buckets, counts = np.unique(np.ceil(np.log(values) / np.log(1 + quality_rules.WIDTH)).astype(int), return_counts=True)
    sketch = [{"bucket": b, "n": n} for b, n in zip(buckets.tolist(), counts.tolist(), strict=True)]
    exact = np.quantile(values, [quality_rules.OUTER, 0.5, 1 - quality_rules.OUTER])
    assert quality_rules.quartiles(sketch, sketch, sketch) == pytest.approx(exact, rel=2 * quality_rules.WIDTH)


def test_language_scores_equal_plain_kernel_ridge_regression():
    """With every text a landmark, the scores are those of the full kernel."""
    texts = ["the cat sat here", "a dog and the cat", "el gato come pan", "un perro y el gato", "le chat et le chien"]
    names, new = ["en", "en", "es", "es", "fr"], "the dog and el pan"
    model = language_id.fit(names, np.array([language_id.presence(t) for t in texts]))
    runs = [{f" {t} "[i : i + n] for n in (1, 2, 3) for i in range(len(t) + 3 - n)} for t in [*texts, new]]
    kernel = np.array([[len(a & b) / (len(a) * len(b)) ** 0.5 for b in runs] for a in runs])
    target = np.where(np.array(names)[:, None] == model.languages, 1.0, -1.0)
    known = kernel[:-1, :-1] + language_id.RIDGE * len(texts) * np.eye(len(texts))
    seen = language_id.presence(new)
    assert (seen / seen.sum() ** 0.5) @ model.weights == pytest.approx(kernel[-1, :-1] @ np.linalg.solve(known, target), abs=0.02)


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up: clean and junk documents with labels, an exact copy, a near copy, odd rows."""
    rng = random.Random(8)
    clean = {i: made_text(rng, 400) for i in range(300)}
    junk = {i: made_text(rng, 60, "buy") for i in range(300, 400)}
    spaced = clean[7].replace(" ", "  ")
    mark = simhash.fingerprint(clean[9].encode(), simhash.SHINGLE_WORDS)
    near = next(
        text for n in range(1000)
        if ((mark ^ simhash.fingerprint((text := f"{clean[9]} w{n:03d}").encode(), simhash.SHINGLE_WORDS)) & (1 << 64) - 1).bit_count() <= 4
    )
    symbols = " # ".join(clean[11].split()[::-1])
    odd = {500: spaced, 501: near, 502: symbols, 503: None, 504: ""}
    rows = [(i, text, "en", "web", "own") for i, text in (clean | junk | odd).items()]
    path = new_workspace(spark, "made-corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in clean), 0) for i in clean | junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_drops_what_it_is_for(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    clean, dropped = set(range(300)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = new_workspace(spark, "made-stage")
        stage(spark, docs, corpus).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        dropped.append({r.doc_id for r in docs.join(kept, "doc_id", "left_anti").collect()})
        docs = kept
    assert dropped == [{*range(300, 400), 503, 504}, {502}, {7}, {501}]
    assert {r.doc_id for r in docs.collect()} == clean - {7} | {500}
    assert docs.where(F.col("own_digest") != "own").isEmpty()

    packed = corpus_pipeline.run(spark, corpus).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max(F.col("start") + F.col("length")).alias("end"))
    rows = packed.collect()
    assert {r.doc_id for r in rows} == clean - {7} | {500} and all(r.n == r.end for r in rows)


def test_grades_follow_the_cumulative_link_formula(spark):
    """Random weights: each threshold gives the chance of a higher grade."""
    rng = np.random.default_rng(3)
    model = quality_classifier.Model(rng.normal(size=quality_classifier.FEATURES), np.array([-0.5, 1.5]))
    texts = ["One two, TWO three!", "aaaaaaa1 aaaaaaa2 aaaaaaa1", "x x x"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality_classifier.graded(df, model).collect():
        features = quality_classifier.text_features(texts[row.doc_id].encode(), quality_classifier.WordFeatures())
        score = sum(model.weights[f] for f in features)
        above = [1 / (1 + np.exp(cut - score)) for cut in model.thresholds]
        assert row.expected_grade == pytest.approx(sum(above))
        assert row.top_probability == pytest.approx(above[-1])
        assert row.kept == (above[-1] >= quality_classifier.KEEP_PROBABILITY)

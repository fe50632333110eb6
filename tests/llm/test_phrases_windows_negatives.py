"""Phrase mining, window packing and hard negatives against plain versions on small rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakeshelf.llm import bpe, hard_negatives, phrases, windows
from lakeshelf.llm.texts import read_vocabulary

#: Made up: few words, so that phrases repeat, and texts with odd characters, breaks and spaces.
WORDS = ["red", "Fish", "blue", "one", "two\x00", "two", "\x01x", "\x85", "é", "a\x00b", "a"]
ODD = [None, "", " \t\n", ".", "one", "one.two", "red fish, red fish;red fish", "RED\tFISH red\r\nfish", "x " * 3000]


def brute_collocations(rows, min_count, top):
    counts, totals, result = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    for lang, n in counts.items():
        found = {p: a for p, a in n.items() if len(p) > 1 and a >= min_count}
        covered = {
            p[i : i + size]
            for p, a in found.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= 80 * found[p[i : i + size]]
        }
        scored = []
        for p, a in found.items():
            if p not in covered:
                cuts = [(2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("batch", [10_000, 7])
def test_collocations_equal_brute_force(spark, monkeypatch, batch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 500)
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, 40))).replace("blue", "blue, ") for _ in range(300)]
    rows = [(t, rng.choice(["en", None, "es"]), "own") for t in texts + ODD]
    df = spark.createDataFrame(rows, "text string, lang string, phrase string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        found = sorted(tuple(row) for row in phrases.collocations(df, min_count=4, top=40).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == brute_collocations([row[:2] for row in rows], 4, 40)


def test_collocations_of_nothing(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def one_by_one(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(capacity - length)
    return sorted(rooms)


def test_runs_of_pieces_are_placed_like_single_ones():
    rng = random.Random(7)
    for _ in range(300):
        capacity = rng.choice([1, 2, 5, 16, 31, 64])
        lengths = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 40)))
        rows, rooms = windows.plan(lengths, capacity).tolist(), Counter()
        for length, first, copies, sequence, _ in rows:
            last = min([r[1] for r in rows if r[0] == length and r[1] > first], default=lengths[length])
            for number in range(first, last):
                rooms[sequence + (number - first) // copies] += length
        assert sorted(capacity - used for used in rooms.values()) == one_by_one(lengths.elements(), capacity)


def test_windows_hold_every_token_once(spark):
    vocabulary = read_vocabulary(bpe.WORD_VOCABULARY)
    library = Tokenizer.from_str(vocabulary)
    texts = [*ODD, "one", *("word " * n for n in (1, 5, 62, 63, 64, 127, 500))]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    placed = windows.pack(windows.pieces(df.repartition(3), vocabulary, 64), 64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = sorted((row for row in placed if row.doc_id == i), key=lambda row: row.start)
        assert [row.start for row in mine] == list(range(0, len(ids), 64))
        for row in mine:
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
            assert row.doc_tokens == len(ids)
        assert sum(row.length for row in mine) == len(ids)
    ends = Counter()
    for row in sorted(placed, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 64
    empty = df.where("doc_id < 0")
    assert windows.pack(windows.pieces(empty, vocabulary)).count() == 0


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    place = hard_negatives.hilbert(grid, bits)
    assert sorted(place) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def brute_negatives(rows):
    best = {}
    for vec_id, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            label = (label + 1) % 10 if vec_id % 7 == 0 else label
            vector = [float(np.floor(256 * x)) for x in vector]
            best[vec_id] = min(best.get(vec_id, (label, vector)), (label, vector))
    rows, result = sorted((i, *row) for i, row in best.items()), []
    for anchor, label, vector in rows:
        if anchor % 100:
            continue
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            result += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fits, 1)]
    return sorted(result)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "BLOCKS_PER_TASK", 3)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 4)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 5))
    rows = []
    for i in range(1500):
        vector = np.round((centres[i % 6] + 0.3 * rng.normal(size=5)) * 4) / 16  # coarse, so that scores tie
        rows.append((i, int(rng.integers(0, 4)), vector.tolist()))
    nan, inf = float("nan"), float("inf")
    rows += [(1600, 1, None), (1700, None, [1.0] * 5), (1800, 1, [nan] * 5), (1900, 1, [1.0, None, 0.0, 0.0, 0.0])]
    rows += [(2000, 1, [inf] * 5), (100, 0, [0.0] * 5), (200, 3, [0.5] * 5), (200, 3, [0.5] * 5), (2100, 9, [0.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    found = hard_negatives.hard_negatives(df)
    assert sorted(tuple(row) for row in found.collect()) == brute_negatives(rows)


def test_hard_negatives_without_anchors(spark):
    df = spark.createDataFrame([(1, 1, [1.0]), (2, 2, [])], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.hard_negatives(df).count() == 0
    assert hard_negatives.hard_negatives(df.where("vec_id < 0")).count() == 0

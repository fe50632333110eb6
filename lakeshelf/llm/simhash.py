"""Near-duplicate documents by SimHash fingerprints within a Hamming distance.

Fingerprints are compared by a generalised pigeonhole: the 64 bits are grouped so that
correlated bits share a partition, and every partition gets its own distance threshold. Two
fingerprints within the maximum distance are then within the threshold of at least one
partition. Dynamic programming over estimated candidate counts chooses the partitions and
thresholds; every fingerprint probes the values near its own in each partition, and the
fingerprints that meet there are verified on all 64 bits.

Null and empty texts have the fingerprint zero and link like any other. Links are never
capped: a group of near copies yields a tree of links instead of all its pairs.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.llm.components import components, saved
from lakeshelf.llm.texts import slices

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Bits that are kept together when partitions are formed.
GROUP_BITS = 8
#: Narrower partitions have too few values to tell fingerprints apart.
MIN_WIDTH = 16
#: Cost of comparing one candidate, as a share of the cost of moving one probe.
CANDIDATE_COST = 0.05
#: A partition value with more fingerprints than this, and than 1/128 of all, is split.
BLOCK = 20_000
SMALL_RUN = 32


def fingerprint(data: bytes, shingle: int) -> int:
    """The 64-bit SimHash of the XXH64 (seed 42) of all word shingles."""
    counts, total, tail = np.zeros(64, np.int64), 0, []
    for part in slices(data.lower()):
        words = tail + part.split()
        if len(words) >= shingle:
            _count_bits(counts, words, shingle)
            total += len(words) - shingle + 1
            tail = words[len(words) - shingle + 1 :]
        else:
            tail = words
    if not total and tail:
        _count_bits(counts, tail, len(tail))
        total = 1
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def _count_bits(counts: np.ndarray, words: list[bytes], shingle: int) -> None:
    text = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(ends) - shingle + 1].tolist(), ends[shingle - 1 :].tolist(), strict=True)
    hashes = np.array([digest(text[a:b], 42) for a, b in spans], "<u8")
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprints(df: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint long`` of every row."""

    def compute(batches):
        for batch in batches:
            values = [
                fingerprint(text.as_buffer().to_pybytes(), shingle) if text.is_valid else 0
                for text in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(values, pa.int64())],
                ["doc_id", "fingerprint"],
            )

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        compute, "doc_id long, fingerprint long"
    )


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, 64)


def _bit_order(points: DataFrame) -> list[int]:
    """The 64 bits, ordered so that each run of ``GROUP_BITS`` holds correlated bits."""

    def count(batches):
        together = np.zeros((64, 64), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), 1 << 14):
                bits = _bits(values[at : at + (1 << 14)]).astype(np.float32)
                together += (bits.T @ bits).astype(np.int64)
        i, j = np.indices((64, 64))
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (i, j, together)], ["i", "j", "n"])

    pairs = points.select("fingerprint").mapInArrow(count, "i long, j long, n long")
    together = np.zeros((64, 64))
    for i, j, n in pairs.groupBy("i", "j").agg(F.sum("n")).collect():  # 4,096 rows
        together[i, j] = n
    total = max(points.count(), 1)
    share = np.diag(together) / total
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(together / total - np.outer(share, share)) / np.outer(spread, spread)
    left, order = set(range(64)), []
    while left:
        group = [max(sorted(left), key=lambda b: alike[b, sorted(left)].sum())]
        left.discard(group[0])
        while len(group) < GROUP_BITS:
            group.append(max(sorted(left), key=lambda b: alike[b, group].sum()))
            left.discard(group[-1])
        order += group
    return order


def _reordered(values: np.ndarray, order: list[int]) -> np.ndarray:
    bits = np.ascontiguousarray(_bits(values)[:, order])
    return np.packbits(bits.ravel(), bitorder="little").view("<u8")


def _distance_shares(points: DataFrame, order: list[int], total: int) -> np.ndarray:
    """For each bit group, the share of fingerprint pairs at each distance within the group."""

    def count(batches):
        seen = np.zeros((8, 256), np.int64)
        for batch in batches:
            parts = _reordered(batch.column(0).to_numpy(), order).view(np.uint8).reshape(-1, 8)
            for g in range(8):
                seen[g] += np.bincount(parts[:, g], minlength=256)
        g, value = np.indices((8, 256))
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (g, value, seen)], ["g", "value", "n"])

    found = points.select("fingerprint").mapInArrow(count, "g long, value long, n long")
    share = np.zeros((8, 256))
    for g, value, n in found.groupBy("g", "value").agg(F.sum("n")).collect():  # 2,048 rows
        share[g, value] = n / total
    distance = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256))
    return np.array([[s @ (distance == d) @ s for d in range(9)] for s in share])


def partition_plan(shares: np.ndarray, total: int, max_distance: int) -> list[tuple[int, int, int]]:
    """``(first bit, width, threshold)`` of each probed partition, at the least estimated cost.

    The thresholds, each plus one, sum to ``max_distance + 1``. A step of the dynamic program
    closes a partition over some of the next bit groups with some threshold, or skips them.
    """
    groups, need = len(shares), max_distance + 1
    best = {(0, 0): (0.0, [])}
    for first in range(groups):
        for used in range(need + 1):
            if (first, used) not in best:
                continue
            cost, plan = best[first, used]
            near = np.ones(1)
            for last in range(first + 1, groups + 1):
                near = np.convolve(near, shares[last - 1])
                width = (last - first) * GROUP_BITS
                for spent in range(need - used + 1):
                    probes = sum(math.comb(width, d) for d in range(spent))
                    step = probes + CANDIDATE_COST * total * near[:spent].sum() * bool(spent)
                    part = [(first * GROUP_BITS, width, spent - 1)] if spent else []
                    if width > 56 or spent and width < MIN_WIDTH:
                        continue
                    key = (last, used + spent)
                    if key not in best or cost + step < best[key][0]:
                        best[key] = (cost + step, plan + part)
    return best[groups, need][1]


def _probes(
    values: np.ndarray, plan: list[tuple[int, int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(keys, whether the key is the fingerprint's own, row numbers) for each partition."""
    rows = np.arange(len(values))
    for number, (first, width, threshold) in enumerate(plan):
        own = (values >> np.uint64(first)) & np.uint64((1 << width) - 1)
        for distance in range(threshold + 1):
            for flips in combinations(range(width), distance):
                mask = np.uint64(sum(1 << b for b in flips))
                keys = (((own ^ mask) << np.uint64(3)) | np.uint64(number)).view(np.int64)
                yield keys, np.full(len(rows), not distance), rows


def links(points: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_distance``.

    ``points``: distinct ``fingerprint long`` with an ``id long`` each, kept on disk. Where
    many fingerprints share a partition value, they are dealt to several tasks in blocks, so
    that every two blocks meet once. The values next to it get the probes of all of them; those
    are dealt out too, and each task sees all fingerprints that have the value themselves.
    """
    total = points.count()
    if total < 2:
        return points.sparkSession.createDataFrame([], "a long, b long")
    order = _bit_order(points)
    plan = partition_plan(_distance_shares(points, order, total), total, max_distance)
    block = max(BLOCK, total // 128)

    def own_keys(batches):
        for batch in batches:
            values = _reordered(batch.column(0).to_numpy(), order)
            for keys, own, _ in _probes(values, [(a, w, 0) for a, w, _ in plan]):
                yield pa.RecordBatch.from_arrays([pa.array(keys[own])], ["key"])

    crowded = (
        points.select("fingerprint").mapInArrow(own_keys, "key long")
        .groupBy("key").count().where(F.col("count") > block)
    )
    hot = {key: -(-n // block) for key, n in crowded.collect()}  # 128 per partition at most
    beside = _beside(hot, plan)
    dealt = np.array([*hot, *beside], np.int64)

    def probe(batches):
        for batch in batches:
            values = _reordered(batch.column(0).to_numpy(), order)
            ids = batch.column(1).to_numpy()
            for keys, own, rows in _probes(values, plan):
                cells = np.zeros(len(rows), np.int64)
                if hot and (split := np.isin(keys, dealt)).any():
                    keys, own, rows, cells = _dealt(keys, own, rows, split, hot, beside)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (keys, cells, own, values[rows].view(np.int64), ids[rows])],
                    ["key", "cell", "own", "value", "id"],
                )

    met = (
        points.select("fingerprint", "id")
        .mapInArrow(probe, "key long, cell long, own boolean, value long, id long")
        .repartition("key", "cell")
        .sortWithinPartitions("key", "cell", F.desc("own"))
    )
    return met.mapInArrow(lambda batches: _verify(batches, max_distance), "a long, b long")


def _beside(hot: dict[int, int], plan: list[tuple[int, int, int]]) -> dict[int, int]:
    """Blocks of probes that reach each key next to crowded ones, which are not included."""
    beside = Counter()
    for key, blocks in hot.items():
        _, width, threshold = plan[key & 7]
        for distance in range(1, threshold + 1):
            for flips in combinations(range(width), distance):
                beside[key ^ sum(8 << b for b in flips)] += blocks
    return {key: blocks for key, blocks in beside.items() if key not in hot}


def _dealt(keys, own, rows, split, hot, beside):
    """Rows of crowded keys go to every cell (i, j) of block pairs that holds their block.

    Of the keys beside them, a probe goes to one cell and a fingerprint's own value to all.
    """
    parts = [(keys[~split], own[~split], rows[~split], np.zeros((~split).sum(), np.int64))]
    for key in np.unique(keys[split]):
        at = np.flatnonzero(keys == key)
        if int(key) in beside:
            blocks = beside[int(key)]
            for cell in range(blocks):
                here = at[own[at] | (rows[at] % blocks == cell)]
                parts.append((keys[here], own[here], rows[here], np.full(len(here), cell + 1)))
            continue
        blocks = hot[int(key)]
        mine = rows[at] % blocks
        for other in range(blocks):
            cell = np.minimum(mine, other) * blocks + np.maximum(mine, other) + 1
            parts.append((keys[at], own[at], rows[at], cell))
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _verify(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (key, cell); rows arrive sorted, own values first."""
    rest = None
    for batch in batches:
        now = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)]
        if rest is not None:
            now = [np.concatenate(x) for x in zip(rest, now, strict=True)]
        if not len(now[0]):
            continue
        change = np.flatnonzero((now[0][1:] != now[0][:-1]) | (now[1][1:] != now[1][:-1])) + 1
        cut = change[-1] if len(change) else 0
        rest = [x[cut:] for x in now]
        if cut:
            yield _link_runs([x[:cut] for x in now], np.append(0, change[:-1]), max_distance)
    if rest is not None and len(rest[0]):
        yield _link_runs(rest, np.zeros(1, np.int64), max_distance)


def _link_runs(columns: list[np.ndarray], starts: np.ndarray, max_distance: int) -> pa.RecordBatch:
    _, _, own, value, ids = columns
    value = value.view(np.uint64)
    sizes = np.diff(np.append(starts, len(own)))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_RUN, sizes) & own
    room = np.repeat(starts + sizes, sizes) - np.arange(len(own))  # rows from here to the run's end
    for step in range(1, min(SMALL_RUN, int(sizes.max()))):
        at = np.flatnonzero(small & (room > step))
        near = np.bitwise_count(value[at] ^ value[at + step]) <= max_distance
        left.append(ids[at[near]])
        right.append(ids[at[near] + step])
    for start, size in zip(starts[sizes > SMALL_RUN], sizes[sizes > SMALL_RUN], strict=True):
        if own[start]:
            a, b = _forest(value[start : start + size], ids[start : start + size], max_distance)
            left.append(a)
            right.append(b)
    empty = np.zeros(0, np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([empty, *x])) for x in (left, right)], ["a", "b"]
    )


def _forest(value: np.ndarray, ids: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """One link fewer than rows for each connected part, found by breadth-first search."""
    left, a, b = np.arange(len(value)), [], []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            now, frontier = frontier[:64], frontier[64:]
            near = np.bitwise_count(value[now][:, None] ^ value[left]) <= max_distance
            hit = near.any(axis=0)
            found = left[hit]
            a.append(ids[found])
            b.append(ids[now[near[:, hit].argmax(axis=0)]])
            left = left[~hit]
            frontier = np.concatenate((frontier, found))
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *a]), np.concatenate([empty, *b])


def near_duplicates(
    df: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    doc_id that links lead to, for every row of ``df (doc_id, text, ...)``.

    Fingerprints are linked, not ids: rows without a doc_id connect their neighbours like any
    other row. A group in which no row has a doc_id has no component_id.
    """
    prints = saved(fingerprints(df, shingle))
    points = saved(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("id", F.col("fingerprint"))
    )
    groups = components(links(points, max_distance))
    linked = points.join(groups, "id")
    smallest = saved(linked.groupBy("component").agg(F.min("first").alias("component_id")))
    named = linked.join(smallest, "component").select("fingerprint", "component_id")
    alone = points.join(groups, "id", "left_anti").select("fingerprint", F.col("first").alias("component_id"))
    return prints.join(saved(named.unionByName(alone)), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

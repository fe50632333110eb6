"""Hard negatives for contrastive training: rows of another label that score nearly like a positive.

Vectors are compared by the inner product of their components in steps of 1/256. The table is
laid out along a Hilbert curve through its most varied dimensions and written to Parquet as blocks
of neighbouring rows, each with a zone map: the least and greatest value in every dimension, and
of the labels. Interval arithmetic on a zone map bounds the scores that an anchor can find in a
block, so a block is sent only to the groups of anchors, and compared only with those anchors,
whose score windows it may reach.

Anchors are rows like any other and are searched for in groups, a stated share of the table.
Rows with a null label, a null vector or a component that is null or not finite take no part. Of
rows that share a vec_id one counts, the least by label and vector. Vectors of different lengths
are compared as if the shorter one ended in zeros. Scores are exact below 2 ** 53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshelf.llm.components import saved
from lakeshelf.workspace import written

STEPS = 256
LABELS, RELABELLED = 10, 7
#: Every 100th vec_id is an anchor.
ANCHORS = 100
POSITIVES = NEGATIVES = 5
#: A negative scores at least this share of its positive, in percent.
LEAST_PERCENT = 80

#: Dimensions that the curve runs through, and the bits of each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
BLOCK_ROWS, GROUP_ANCHORS, BLOCKS_PER_TASK = 1024, 4096, 16
_ANY = float(1 << 62)

_BLOCK = "block long, ids binary, labels binary, vectors binary, low array<double>, high array<double>"
_ANCHOR = "vec_id long, label int, block long, vector binary, lows array<double>, highs array<double>"


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """The place of each point (a row of integers below ``2 ** bits``) on the Hilbert curve.

    From the highest bit down, every quadrant is mirrored or turned so that the curve enters and
    leaves it next to its neighbours; the bits that remain are a Gray code of the place.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        lower = np.uint64((1 << bit) - 1)
        for row in x:
            upper = row >> np.uint64(bit) & one == one
            swap = np.where(upper, 0, (x[0] ^ row) & lower)
            x[0] ^= np.where(upper, lower, swap)
            row ^= swap
    place, parity = np.zeros(x.shape[1], np.uint64), np.zeros(x.shape[1], np.uint64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            parity ^= row >> np.uint64(bit) & one
            place = place << one | parity
    return place.view(np.int64)


def valid_rows(df: DataFrame) -> DataFrame:
    """``vec_id, label, embedding array<double>`` of the rows that take part, with labels moved on
    where vec_id is divisible by 7 and components in whole steps."""
    moved = F.when(F.col("vec_id") % RELABELLED == 0, (F.col("label") + 1) % LABELS).otherwise(F.col("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("double"))
    return (
        df.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
        .select(F.col("vec_id").cast("long"), F.struct(moved.cast("int").alias("label"), steps.alias("embedding")).alias("row"))
        .groupBy("vec_id").agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def blocks(rows: DataFrame) -> DataFrame:
    """The rows along the curve in blocks with zone maps, written to Parquet."""
    ranges = (
        rows.select(F.posexplode("embedding").alias("at", "x")).groupBy("at")
        .agg(F.min("x"), F.max("x"), F.variance("x")).orderBy("at").collect()
    )  # one row per dimension
    width = len(ranges)
    varied = sorted(range(width), key=lambda at: -(ranges[at][3] or 0))[:CURVE_DIMENSIONS]
    low = np.array([ranges[at][1] for at in varied])
    scale = np.array([(1 << CURVE_BITS) / (ranges[at][2] - ranges[at][1] + 1) for at in varied])

    def matrix(column: pa.Array) -> np.ndarray:
        sizes, values = np.asarray(column.value_lengths()), np.asarray(column.flatten())
        full = np.zeros((len(sizes), width))
        full[np.arange(width) < sizes[:, None]] = values
        return full

    def placed(batches):
        for batch in batches:
            points = (matrix(batch.column(2))[:, varied] - low) * scale
            place = hilbert(points, CURVE_BITS) if varied else np.zeros(len(batch), np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])

    def block(number, batches):
        ids, labels = (np.concatenate([b.column(i).to_numpy() for b in batches]) for i in (0, 1))
        vectors = np.concatenate([matrix(b.column(2)) for b in batches])
        order = np.argsort(ids)
        zones = np.column_stack([labels, vectors])
        values = [number, ids[order].tobytes(), labels[order].tobytes(), vectors[order].tobytes()]
        return values + [zones.min(axis=0).tolist(), zones.max(axis=0).tolist()]

    def cut(batches):
        number = TaskContext.get().partitionId() << 32
        for part in _regrouped(batches, BLOCK_ROWS):
            yield _rows([block(number, part)], _BLOCK)
            number += 1

    curve = rows.mapInArrow(placed, "vec_id long, label int, embedding array<double>, place long")
    return written(
        curve.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id").mapInArrow(cut, _BLOCK),
        "vector-blocks",
    )


def _regrouped(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """The rows of a task in lists of batches that hold ``size`` rows each, the last one fewer."""
    waiting, room = [], size
    for batch in batches:
        while len(batch):
            waiting.append(batch.slice(0, room))
            batch, room = batch.slice(room), room - len(waiting[-1])
            if not room:
                yield waiting
                waiting, room = [], size
    if waiting:
        yield waiting


_FOUND = "anchor_id long, window int, id long, score long"
_TYPES = {
    "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
}


def _rows(rows: list, schema: str) -> pa.RecordBatch:
    fields = [field.split(" ") for field in schema.split(", ")]
    columns = [pa.array([row[i] for row in rows], _TYPES[kind]) for i, (_, kind) in enumerate(fields)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def _members(ids: bytes, labels: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(labels, np.int32), np.frombuffer(vectors).reshape(len(ids), -1)


def anchors(table: DataFrame) -> DataFrame:
    """The anchors with one score window each: from the score of the fifth positive in their own
    block, which no row that counts can miss, upwards."""

    def find(batches):
        for batch in batches:
            for number, *payload in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                ids, labels, vectors = _members(*payload)
                rows = []
                for at in np.flatnonzero(ids % ANCHORS == 0):
                    scores = np.sort((vectors @ vectors[at])[(labels == labels[at]) & (ids != ids[at])])
                    least = scores[-POSITIVES] if len(scores) >= POSITIVES else -_ANY
                    rows.append((ids[at], labels[at], number, vectors[at].tobytes(), [least], [_ANY]))
                yield _rows(rows, _ANCHOR)

    return table.select("block", "ids", "labels", "vectors").mapInArrow(find, _ANCHOR)


_GROUP = "group long, ids binary, labels binary, vectors binary, lows binary, highs binary, low array<double>, high array<double>"


def _groups(wanted: DataFrame) -> DataFrame:
    """Anchors in groups of neighbours on the curve, with the hull of their vectors and windows.

    Missing windows are empty ones.
    """

    def group(batches):
        number = TaskContext.get().partitionId() << 32
        for part in _regrouped(batches, GROUP_ANCHORS):
            rows = [row for batch in part for row in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 4, 5)), strict=True)]
            ids, labels = np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows], np.int32)
            vectors = np.stack([np.frombuffer(r[2]) for r in rows])
            lows, highs = np.full((len(rows), POSITIVES), _ANY), np.full((len(rows), POSITIVES), -_ANY)
            for i, row in enumerate(rows):
                lows[i, : len(row[3])], highs[i, : len(row[4])] = row[3], row[4]
            hull = np.column_stack([labels, vectors])
            hull = [[*hull.min(axis=0), lows.min()], [*hull.max(axis=0), highs.max()]]
            yield _rows([(number, *(x.tobytes() for x in (ids, labels, vectors, lows, highs)), *hull)], _GROUP)
            number += 1

    return saved(wanted.repartitionByRange("block", "vec_id").sortWithinPartitions("block", "vec_id").mapInArrow(group, _GROUP))


def reach(low: np.ndarray, high: np.ndarray, least: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the inner products of a vector in the box ``low, high`` with one in each of the
    boxes ``least, most``."""
    ends = np.stack([low * least, low * most, high * least, high * most])
    return ends.min(axis=0).sum(axis=-1), ends.max(axis=0).sum(axis=-1)


def search(table: DataFrame, wanted: DataFrame, same: bool, count: int) -> DataFrame:
    """``anchor_id, window, id, score``: the ``count`` best rows in each score window of each
    anchor, of the anchor's label or of any other; ties go to the smaller id."""
    groups = _groups(wanted)
    hulls = groups.select("group", "low", "high").collect()  # one row per 4,096 anchors
    if not hulls:
        return table.sparkSession.createDataFrame([], f"{_FOUND}, place int")
    tasks = -(-table.count() // BLOCKS_PER_TASK)
    names = np.array([row.group for row in hulls], np.int64)
    least, most = (np.array([row[i] for row in hulls], float) for i in (1, 2))

    def readers(batches):
        """The groups that a block may matter to, by its zone map alone."""
        for batch in batches:
            rows = []
            for number, low, high in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                low, high = np.array(low), np.array(high)
                lower, upper = reach(low[1:], high[1:], least[:, 1:-1], most[:, 1:-1])
                hit = (upper >= least[:, -1]) & (lower <= most[:, -1])
                if same:
                    hit &= (low[0] <= most[:, 0]) & (high[0] >= least[:, 0])
                rows += [(number, name) for name in names[hit]]
            yield _rows(rows, "block long, group long")

    def best(batches):
        """Anchors of a group arrive before the blocks that they are compared with."""
        group, found = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["lows"] is not None:
                    yield from _best(found, count)
                    ids, labels, vectors = _members(row["ids"], row["labels"], row["vectors"])
                    lows, highs = (np.frombuffer(row[c]).reshape(len(ids), -1) for c in ("lows", "highs"))
                    group, found = (ids, labels, vectors, lows, highs), []
                else:
                    found += _compared(group, row, same, count)
        yield from _best(found, count)

    task = F.pmod(F.xxhash64("block"), F.lit(max(tasks, 1))).alias("task")
    needed = table.select("block", "low", "high").mapInArrow(readers, "block long, group long")
    empty = F.lit(None).cast("binary")
    payload = ["ids", "labels", "vectors"]
    read = table.join(needed, "block").select("group", task, *payload, empty.alias("lows"), empty.alias("highs"), "low", "high")
    sent = groups.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(max(tasks, 1) - 1).cast("long"))))
    met = sent.select(*read.columns).unionByName(read)
    met = met.repartition("group", "task").sortWithinPartitions("group", "task", F.col("lows").isNull())
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return (
        met.mapInArrow(best, _FOUND)
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
    )


def _compared(group: tuple, block: dict, same: bool, count: int) -> list[tuple]:
    """The best rows of a block for every window of those anchors that its zone map lets through."""
    anchor_ids, anchor_labels, anchor_vectors, lows, highs = group
    low, high = np.array(block["low"]), np.array(block["high"])
    lower, upper = reach(low[1:], high[1:], anchor_vectors, anchor_vectors)
    use = np.flatnonzero(((upper[:, None] >= lows) & (lower[:, None] <= highs)).any(axis=1))
    if not len(use):
        return []
    ids, labels, vectors = _members(block["ids"], block["labels"], block["vectors"])
    scores = anchor_vectors[use] @ vectors.T
    fits = (labels == anchor_labels[use, None]) == same
    fits &= ids != anchor_ids[use, None]
    scores[~fits] = -np.inf
    out = []
    for window in range(lows.shape[1]):
        least, most = lows[use, window, None], highs[use, window, None]
        open_ = np.flatnonzero(least[:, 0] <= most[:, 0])
        left = np.where((scores[open_] >= least[open_]) & (scores[open_] <= most[open_]), scores[open_], -np.inf)
        for _ in range(count):
            at = left.argmax(axis=1)  # the first of equals has the smallest id
            top = left[np.arange(len(left)), at]
            hit = top > -np.inf
            open_, left, at, top = open_[hit], left[hit], at[hit], top[hit]
            if not len(at):
                break
            left[np.arange(len(left)), at] = -np.inf
            out.append((anchor_ids[use[open_]], np.full(len(at), window, np.int32), ids[at], top.astype(np.int64)))
    return out


def _best(found: list[tuple], count: int) -> Iterator[pa.RecordBatch]:
    if found:
        anchor, window, ids, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((ids, -score, window, anchor))
        anchor, window, ids, score = (x[order] for x in (anchor, window, ids, score))
        first = np.append(True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1]))
        start = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        keep = np.arange(len(first)) - start < count
        columns = [pa.array(x[keep]) for x in (anchor, window, ids, score)]
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "window", "id", "score"])


def hard_negatives(df: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    For each anchor and each of its 5 best rows of the same label: the 5 best rows of other labels
    that score from 80 % of the positive up to as much as it. ``df``: ``vec_id, label, embedding``.
    """
    table = blocks(valid_rows(df))
    wanted = saved(anchors(table))
    positives = saved(search(table, wanted, True, POSITIVES))
    windows = (
        positives.groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("found"))  # 5 at most
        .select(
            "vec_id",
            F.transform("found", lambda p: F.ceil(p["score"] * LEAST_PERCENT / 100).cast("double")).alias("lows"),
            F.transform("found", lambda p: p["score"].cast("double")).alias("highs"),
        )
    )
    found = search(table, wanted.drop("lows", "highs").join(windows, "vec_id"), False, NEGATIVES)
    return found.join(
        positives.select(
            "anchor_id", (F.col("place") - 1).alias("window"), F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        ),
        ["anchor_id", "window"],
    ).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the embeddings table."""
    return hard_negatives(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

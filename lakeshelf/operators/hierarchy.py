"""Levels and team totals of a hierarchy given by each member's direct superior.

Pointers are doubled: after round k every member knows who is ``2 ** k`` steps above, and what
the members less than ``2 ** k`` steps below add up to. A chain of 10,000 superiors therefore takes
14 rounds, each a join and an aggregate over one row per member, and no table of all pairs of
superiors and subordinates arises. When the number of members pointed at no longer falls, only
those whose chain runs in a circle are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.workspace import new_workspace, remove_own_folder


class _Rounds:
    """Writes the table of each round and removes the one before it."""

    def __init__(self, spark, job: str):
        self.spark, self.root, self.count = spark, new_workspace(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        if self.count:
            remove_own_folder(self.spark, f"{self.root}/{self.count - 1}")
        self.count += 1
        return self.spark.read.schema(df.schema).parquet(path)


TOTALS = ("size", "paid", "salary")


def _above(table: DataFrame, columns: list[str]) -> DataFrame:
    """The table's rows under names that say they belong to the member pointed at."""
    return table.select(F.col("id").alias("up_id"), *[F.col(c).alias(f"up_{c}") for c in columns])


def _with_sums(table: DataFrame, below: DataFrame) -> DataFrame:
    """The table with ``below (up, size, paid, salary)`` added to the totals of member ``up``."""
    sums = below.where("up IS NOT NULL").groupBy("up").agg(*[F.sum(c).alias(f"more_{c}") for c in TOTALS])
    joined = table.join(sums.withColumnRenamed("up", "sum_id"), F.col("id") == F.col("sum_id"), "left")
    totals = [(F.col(c) + F.coalesce(F.col(f"more_{c}"), F.lit(0))).alias(c) for c in TOTALS]
    return joined.select(*[c for c in table.columns if c not in TOTALS], *totals)


def team_totals(members: DataFrame) -> DataFrame:
    """``id, level, direct_reports, team_size, team_salary`` for ``members (id, superior, salary)``.

    ``id`` is unique. A superior that is null, unknown or the member itself counts as none. The
    level is the number of superiors above, null where their chain runs in a circle; members of a
    circle have everybody else in it, and all below them, in their team.
    """
    own = members.select("id", "superior", F.col("salary").cast("long").alias("own"))
    known = members.select(F.col("id").alias("known_id"))
    linked = own.join(known, (F.col("superior") == F.col("known_id")) & (F.col("superior") != F.col("id")), "left")
    rounds = _Rounds(members.sparkSession, "hierarchy")
    base = _Rounds(members.sparkSession, "hierarchy-members").keep(
        linked.select("id", F.col("known_id").alias("superior"), "own")
    )
    state = rounds.keep(
        base.select(
            "id", F.col("superior").alias("up"), F.col("superior").isNotNull().cast("int").alias("steps"),
            F.lit(1).cast("long").alias("size"), F.col("own").isNotNull().cast("long").alias("paid"),
            F.coalesce("own", F.lit(0)).alias("salary"),
        )
    )
    pointed = None
    while (now := state.where("up IS NOT NULL").select("up").distinct().count()) != pointed:
        pointed = now
        moved = state.join(_above(state, ["up", "steps"]), F.col("up") == F.col("up_id"), "left").select(
            "id", F.col("up_up").alias("up"), (F.col("steps") + F.coalesce("up_steps", F.lit(0))).alias("steps"), *TOTALS
        )
        state = rounds.keep(_with_sums(moved, state.select("up", *TOTALS)))
    if pointed:
        state = rounds.keep(_with_circles(state, base, pointed, rounds.root))
    reports = base.where("superior IS NOT NULL").groupBy(F.col("superior").alias("boss")).agg(F.count("*").alias("n"))
    return (
        state.join(base.select(F.col("id").alias("own_id"), "own"), F.col("id") == F.col("own_id"))
        .join(reports, F.col("id") == F.col("boss"), "left")
        .select(
            "id",
            F.when(F.col("up").isNull(), F.col("steps")).alias("level"),
            F.coalesce("n", F.lit(0)).cast("long").alias("direct_reports"),
            (F.col("size") - 1).alias("team_size"),
            F.when(F.col("paid") > F.col("own").isNotNull().cast("int"), F.col("salary") - F.coalesce("own", F.lit(0)))
            .alias("team_salary"),
        )
    )


def _with_circles(state: DataFrame, base: DataFrame, count: int, root: str) -> DataFrame:
    """``state`` with the totals of the members of circles set to those of their whole circle.

    Those members are the ones still pointed at. Within them, pointer doubling finds the smallest
    id of each circle.
    """
    rounds = _Rounds(state.sparkSession, "circles")
    inside = state.where("up IS NOT NULL").select(F.col("up").alias("id")).distinct()
    ring = rounds.keep(
        base.join(inside, "id").select("id", F.col("superior").alias("up"), F.least("id", "superior").alias("least"))
    )
    for _ in range(count.bit_length()):
        ring = rounds.keep(
            ring.join(_above(ring, ["up", "least"]), F.col("up") == F.col("up_id"))
            .select("id", F.col("up_up").alias("up"), F.least("least", "up_least").alias("least"))
        )
    members = ring.select(F.col("id").alias("ring_id"), F.col("least").alias("ring"))
    alone = base.join(members, F.col("id") == F.col("ring_id")).select(
        "ring", F.lit(1).cast("long").alias("size"), F.col("own").isNotNull().cast("long").alias("paid"),
        F.coalesce("own", F.lit(0)).alias("salary"),
    )
    # Teams that hang below a circle are complete; each counts once, where it meets the circle.
    hanging = (
        state.join(base.select(F.col("id").alias("own_id"), "superior"), F.col("id") == F.col("own_id"))
        .join(members.select(F.col("ring_id").alias("inside_id")), F.col("id") == F.col("inside_id"), "left_anti")
        .join(members, F.col("superior") == F.col("ring_id")).select("ring", *TOTALS)
    )
    totals = alone.unionByName(hanging).groupBy("ring").agg(*[F.sum(c).alias(f"all_{c}") for c in TOTALS])
    joined = state.join(members.join(totals, "ring"), F.col("id") == F.col("ring_id"), "left")
    return joined.select(
        "id", "up", "steps", *[F.coalesce(f"all_{c}", c).alias(c) for c in TOTALS]
    )

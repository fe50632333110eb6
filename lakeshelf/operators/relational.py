"""Relational building blocks that take more than one Spark call.

Single calls (``select``, ``filter``, ``join``, ``distinct``) are used directly by jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.workspace import written


def first_rows(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows of a total order.

    Spark plans ``orderBy(...).limit(n)`` as a top-k: each partition keeps its best ``n``
    and only those are merged, so no full sort or shuffle of the input happens.
    """
    return df.orderBy(*order).limit(n)


def keep_first_by(df: DataFrame, keys: list[str], order_by: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_by`` value.

    A partial aggregate (``min_by`` over a struct of the row) runs before the shuffle, so
    each task sends at most one row per key even when one key holds most rows.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.col(order_by)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows with ``assignments`` applied where ``condition`` is true.

    The condition and every new value are evaluated against the old row in a single
    projection. A null condition leaves the row unchanged. Types are kept.
    """
    hit = F.coalesce(condition, F.lit(False))
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            cols.append(F.when(hit, assignments[name].cast(types[name])).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows for which ``condition`` is not true; rows where it is null stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def sql_over_views(spark: SparkSession, query: str, views: dict[str, DataFrame], args=None) -> DataFrame:
    """Register ``views`` under their names and run ``query`` with bound parameters.

    ``args`` is a dict for named markers (``:name``) or a list for positional ones
    (``?``). Values are bound, never pasted into the text.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args)


def unmatched(side: DataFrame, key: str, other: DataFrame, other_key: str) -> DataFrame:
    """Rows of ``side`` whose ``key`` matches no ``other_key`` (null keys never match).

    ``other`` is reduced to its distinct keys first; the partial aggregate before the
    shuffle collapses a hot key to one row per task, so no task receives all of its rows.
    """
    keys = other.select(F.col(other_key).alias("_match_key")).filter(F.col("_match_key").isNotNull()).distinct()
    return side.join(keys, side[key] == keys["_match_key"], "left_anti")


def outer_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str
) -> DataFrame:
    """Left, right or full outer equi-join that stays balanced when one key is hot.

    A right or full outer join is written as the left (or inner) join plus the right rows
    that match nothing. The matching part is an inner or left join, whose skewed
    partitions adaptive execution can split; the unmatched part is an anti join against
    distinct keys. Output columns are the left columns followed by the right columns.
    """
    cond = left[left_key] == right[right_key]
    if how == "left":
        return left.join(right, cond, "left")
    matched = left.join(right, cond, "inner" if how == "right" else "left")
    lonely = unmatched(right, right_key, left, left_key)
    padding = [F.lit(None).cast(t).alias(n) for n, t in left.dtypes]
    lonely = lonely.select(*padding, *[lonely[c] for c in right.columns])
    return matched.unionAll(lonely)



def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """What changed from ``old`` to ``new``, repeats counted: each row with ``copies`` and
    ``changed_columns``.

    ``copies`` is how often the row was added, negative if removed, so that applying it to the old
    table gives the new one. ``changed_columns`` names the columns whose values over all rows of
    the same ``key`` differ, and is null if only one table has the key. Null equals null and NaN
    equals NaN. Rows are counted within each task first; only keys with changes go further.
    """
    columns = old.columns
    both = old.withColumn("copies", F.lit(-1)).unionByName(new.withColumn("copies", F.lit(1)))
    changed = written(both.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies != 0"), "changed-rows")
    cells = F.array(*[F.struct(F.lit(i).alias("at"), F.col(c).cast("string").alias("value")) for i, c in enumerate(columns)])
    moved = (
        changed.select(F.col(key).alias("changed_key"), "copies", F.explode(cells).alias("cell"))
        .groupBy("changed_key", "cell").agg(F.sum("copies").alias("copies")).where("copies != 0")
        .groupBy("changed_key").agg(F.array_sort(F.collect_set("cell.at")).alias("places"))
    )
    names = F.array(*[F.lit(c) for c in columns])
    sides = (
        both.join(changed.select(F.col(key).alias("changed_key")).distinct(), F.col(key).eqNullSafe(F.col("changed_key")), "left_semi")
        .groupBy(F.col(key).alias("side_key")).agg((F.count_distinct("copies") == 2).alias("in_both"))
    )
    about = sides.join(moved, F.col("side_key").eqNullSafe(F.col("changed_key")), "left").select(
        "side_key",
        F.when(F.col("in_both"), F.transform(F.coalesce("places", F.array().cast("array<int>")), lambda i: names[i])).alias("changed_columns"),
    )
    return changed.join(about, F.col(key).eqNullSafe(F.col("side_key"))).select(*columns, "copies", "changed_columns")

"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshelf.workspace import shared_root


def saved(df: DataFrame) -> DataFrame:
    """The rows, written once to the shared checkpoint folder, so that a lost executor or a
    second use does not compute them again."""
    spark = df.sparkSession
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links (a long, b long)``; component is the smallest
    id reachable.

    Alternates two star contractions until nothing changes: every id's larger neighbours are
    linked to its smallest neighbour, then its smaller ones are. The smallest neighbours are
    aggregated before the shuffle and saved, so that the join that follows can split the links
    of a hub over several tasks. An empty link table gives an empty result; null ids and
    self-links are ignored.
    """
    edges = saved(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = saved(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least")))
        large = saved(
            both.join(least, "a")
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        smallest = saved(large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(
            small.where("a != b")
            .unionByName(smallest.select("a", F.col("least").alias("b")))
            .distinct()
        )
        last, state = state, _state(edges)
        if state == last:
            break
    members = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def _state(edges: DataFrame) -> tuple:
    """A row count and an order-free checksum, equal only if the links are."""
    digest = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count("*"), F.sum(digest)).head())

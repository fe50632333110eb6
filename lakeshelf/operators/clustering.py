"""Customer segmentation: min-max features and k-means with MLlib.

Features are min-max normalised with native expressions (the per-column bounds, two
numbers each, are the only thing that reaches the driver) and clustered with MLlib's
k-means, which runs each refinement round as a distributed job. Assignment and cost are computed
with native higher-order functions against the k centres, which travel inside the plan as
a literal array (k small vectors, a size fixed by k, not by the data).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SEED = 20240101


def prepare_features(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features``: each of ``columns`` min-max scaled to [0, 1].

    The minimum and maximum of every column come from one aggregate (two numbers per
    column reach the driver); each feature is then ``(x - min) / (max - min)`` as a native
    expression. A column whose maximum equals its minimum scales to 0.5.
    """
    bounds = df.agg(
        *[F.min(c).cast("double").alias(f"_lo{i}") for i, c in enumerate(columns)],
        *[F.max(c).cast("double").alias(f"_hi{i}") for i, c in enumerate(columns)],
    ).first()
    scaled = []
    for i, c in enumerate(columns):
        lo, hi = bounds[f"_lo{i}"], bounds[f"_hi{i}"]
        if lo is None:
            scaled.append(F.lit(None).cast("double"))
        elif hi == lo:
            scaled.append(F.lit(0.5))
        else:
            scaled.append((F.col(c).cast("double") - F.lit(lo)) / F.lit(hi - lo))
    return df.select(*keep, F.array(*scaled).alias("features"))


@dataclass(frozen=True)
class Fit:
    model: KMeansModel
    k: int
    seed: int
    rounds: int

    @property
    def centers(self) -> list[list[float]]:
        return [[float(x) for x in c] for c in self.model.clusterCenters()]


def fit_kmeans(features: DataFrame, k: int, seed: int = DEFAULT_SEED, max_iter: int = 20, tol: float = 1e-4) -> Fit:
    """k-means on the ``features`` array column (Euclidean, k-means|| initialisation)."""
    vectors = features.select(array_to_vector("features").alias("features"))
    km = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features", distanceMeasure="euclidean")
    model = km.fit(vectors)
    return Fit(model=model, k=k, seed=seed, rounds=int(model.summary.numIter))


def _centers_literal(centers: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])


def _squared_distances(centers: list[list[float]]) -> Column:
    """Array of squared Euclidean distances from ``features`` to each centre."""
    def dist(center: Column) -> Column:
        return F.aggregate(
            F.zip_with(F.col("features"), center, lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.transform(_centers_literal(centers), dist)


def assign_clusters(features: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Each row with ``cluster`` (nearest centre, ties to the lowest index) and ``sq_dist``."""
    d = features.withColumn("_d", _squared_distances(centers))
    return (
        d.withColumn("sq_dist", F.array_min("_d"))
        .withColumn("cluster", (F.array_position("_d", F.col("sq_dist")) - 1).cast("int"))
        .drop("_d")
    )


def cluster_cost(features: DataFrame, centers: list[list[float]]) -> Column:
    """Aggregate: sum of squared distances to the nearest centre (use in ``agg``)."""
    return F.sum(F.array_min(_squared_distances(centers)))


def cluster_table(spark: SparkSession, features: DataFrame, fit: Fit) -> DataFrame:
    """One row per cluster: ``cluster``, ``center`` and ``size`` (rows nearest to it)."""
    sizes = assign_clusters(features, fit.centers).groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    centers = spark.createDataFrame(
        [(i, c) for i, c in enumerate(fit.centers)], "cluster int, center array<double>"
    )
    return centers.join(F.broadcast(sizes), "cluster", "left").select(
        "cluster", "center", F.coalesce("size", F.lit(0)).cast("bigint").alias("size")
    )


def save_fit(spark: SparkSession, fit: Fit, path: str) -> None:
    """Save the model and a one-row record of k, seed and rounds used."""
    fit.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(fit.k, fit.seed, fit.rounds)], "k int, seed bigint, rounds int").write.mode(
        "overwrite"
    ).parquet(f"{path}/fit_record")

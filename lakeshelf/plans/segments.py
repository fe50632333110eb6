"""Customer segments: k-means over the normalised age and salary of clean persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.clustering import (
    DEFAULT_SEED,
    assign_clusters,
    cluster_cost,
    cluster_table,
    fit_kmeans,
    prepare_features,
    save_fit,
)
from lakeshelf.operators.quality import STRICT
from lakeshelf.sources.readers import read_table
from lakeshelf.workspace import new_workspace, shared_root


def clean_persons(persons: DataFrame) -> DataFrame:
    """Rows of the person file passing the strict person rules, repeats kept."""
    as_entity = persons.withColumnRenamed("name", "person_name")
    return STRICT.person.apply(as_entity).withColumnRenamed("person_name", "name")


def person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean persons with ``features`` = min-max scaled [age, salary]."""
    persons = clean_persons(read_table(spark, data_dir, "persons"))
    return prepare_features(persons, ["age", "salary"], keep=["person_id", "age", "salary"])


PREPARE_FEATURES_SQL = """
WITH p AS (
  SELECT person_id, age, salary FROM persons
  WHERE person_id IS NOT NULL AND name IS NOT NULL AND salary IS NOT NULL AND NOT isnan(salary)
    AND salary BETWEEN 0 AND 10000 AND age > 0 AND age < 60
), m AS (SELECT min(age) AS a0, max(age) AS a1, min(salary) AS s0, max(salary) AS s1 FROM p)
SELECT person_id, age, salary,
       [CASE WHEN a1 = a0 THEN 0.5 ELSE (age - a0)::DOUBLE / (a1 - a0)::DOUBLE END,
        CASE WHEN s1 = s0 THEN 0.5 ELSE (salary - s0) / (s1 - s0) END] AS features
FROM p, m
"""


def kmeans_fit(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Three person segments: centre and size per cluster; the model and seed are saved."""
    features = person_features(spark, data_dir).select("person_id", "features")
    fit = fit_kmeans(features, k, seed)
    save_fit(spark, fit, new_workspace(spark, "kmeans"))
    return cluster_table(spark, features, fit)


def kmeans_inertia(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sum of squared distances from each person to the nearest fitted centre."""
    features = person_features(spark, data_dir).select("features")
    fit = fit_kmeans(features, k, seed)
    return features.agg(cluster_cost(features, fit.centers).alias("cost")).select(
        F.lit(k).cast("int").alias("k"), "cost"
    )


def kmeans_assign_segments(spark: SparkSession, data_dir: str, k: int = 3, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each clean person with the index of its nearest centre."""
    features = person_features(spark, data_dir).select("person_id", "features")
    fit = fit_kmeans(features, k, seed)
    return assign_clusters(features, fit.centers).select("person_id", "features", "cluster")


def kmeans_inertia_curve(
    spark: SparkSession, data_dir: str, ks: range = range(2, 9), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cost for each k in ``ks``, to choose the number of segments (the elbow).

    The features are computed once and checkpointed to the shared folder, so each of the
    fits reads the same materialised rows instead of recomputing them.
    """
    shared_root(spark)  # a reliable checkpoint folder must be set before checkpoint()
    features = person_features(spark, data_dir).select("features").checkpoint()
    costs = []
    for k in ks:
        fit = fit_kmeans(features, k, seed)
        costs.append(
            features.agg(cluster_cost(features, fit.centers).alias("cost")).select(
                F.lit(k).cast("int").alias("k"), "cost"
            )
        )
    out = costs[0]
    for c in costs[1:]:
        out = out.unionByName(c)
    return out

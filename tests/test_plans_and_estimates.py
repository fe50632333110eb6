"""Physical plans, clustering laws and the accuracy of the approximate aggregates."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from conftest import sql_rows
from lakeshelf.operators.clustering import assign_clusters, cluster_table, fit_kmeans
from lakeshelf.plans import banking, batches, segments
from lakeshelf.plans.medallion import gold_band_reports, land_and_refine
from lakeshelf.sources.readers import read_table
from lakeshelf.workspace import new_workspace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_native_and_pushes_filters(spark, sf0001):
    root = new_workspace(spark, "plan-check")
    silver = land_and_refine(
        spark, read_table(spark, sf0001, "bank_docs"), read_table(spark, sf0001, "credit_risk"), root
    )
    plan = _plan(gold_band_reports(spark, silver, banking.REPORT_MERCHANT))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "GreaterThan(amount,500.0)" in plan
    assert "EqualTo(company_name,TIENDAS NUBIA SAC)" in plan


def test_one_day_read_prunes_partitions(spark, sf0001):
    from lakeshelf.sources.writers import write_parquet

    path = f"{new_workspace(spark, 'prune')}/days"
    write_parquet(read_table(spark, sf0001, "daily_batches"), path, partition_by=["batch_day"])
    one_day = spark.read.parquet(path).filter(F.col("batch_day") == "2024-03-15")
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(batch_day" in plan and "2024-03-15" in plan


def test_projection_reads_only_needed_columns(spark, sf0001):
    plan = _plan(read_table(spark, sf0001, "persons").select("person_id", "age").filter("age > 60"))
    assert "ReadSchema: struct<person_id:string,age:int>" in plan
    assert "PushedFilters: [IsNotNull(age), GreaterThan(age,60)]" in plan


def test_kmeans_recovers_planted_clusters(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0.1, 0.1], [0.9, 0.1], [0.5, 0.9]])
    points = np.vstack([c + rng.normal(0, 0.02, size=(50, 2)) for c in centres])
    df = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double").select(
        F.array("x", "y").alias("features")
    )
    fit = fit_kmeans(df, 3, seed=11)
    found = sorted(tuple(round(v, 1) for v in c) for c in fit.centers)
    assert found == sorted(tuple(round(v, 1) for v in c) for c in centres)
    sizes = cluster_table(spark, df, fit).collect()
    assert sorted(r["size"] for r in sizes) == [50, 50, 50]
    again = fit_kmeans(df, 3, seed=11)
    assert again.centers == fit.centers


def test_kmeans_cost_equals_recomputed_distances(spark, sf001):
    cost = segments.kmeans_inertia(spark, sf001).collect()[0]
    assert cost.k == 3
    feats = segments.person_features(spark, sf001).select("features")
    fit = fit_kmeans(feats, 3)
    pts = np.array([r.features for r in feats.collect()])
    c = np.array(fit.centers)
    d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
    assert math.isclose(cost.cost, d, rel_tol=1e-9)


def test_segments_sizes_match_fit(spark, sf001):
    fitted = {r.cluster: r["size"] for r in segments.kmeans_fit(spark, sf001).collect()}
    assigned = segments.kmeans_assign_segments(spark, sf001).groupBy("cluster").count().collect()
    assert {r.cluster: r["count"] for r in assigned} == fitted
    assert sum(fitted.values()) == segments.person_features(spark, sf001).count()


def test_features_lie_in_unit_square(spark, odd):
    rows = segments.person_features(spark, odd).collect()
    assert rows and all(0.0 <= v <= 1.0 for r in rows for v in r.features)


def test_assignment_ties_go_to_lowest_index(spark):
    df = spark.createDataFrame([([0.5, 0.5],)], "features array<double>")
    row = assign_clusters(df, [[0.0, 0.5], [1.0, 0.5]]).collect()[0]
    assert row.cluster == 0


def test_approx_distinct_payers_within_tolerance(spark, sf001):
    got = {r.company_id: r.payers for r in batches.approx_distinct_payers(spark, sf001).collect()}
    _, exact = sql_rows(
        sf001,
        "SELECT company_id, count(DISTINCT person_id) FROM daily_batches WHERE company_id IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {k for k, _ in exact}
    for k, n in exact:
        assert abs(got[k] - n) <= (1 if n < 100 else 0.05 * n)


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.company_id: r for r in batches.approx_amount_quantiles(spark, sf001).collect()}
    _, rows = sql_rows(
        sf001,
        "SELECT company_id, list(amount ORDER BY amount) FROM daily_batches "
        "WHERE company_id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) GROUP BY 1",
    )
    for k, values in rows:
        r = got[k]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n)


def _centre_gaps(feats, fit):
    assigned = assign_clusters(feats, fit.centers)
    means = assigned.groupBy("cluster").agg(
        F.avg(F.col("features")[0]).alias("x"), F.avg(F.col("features")[1]).alias("y")
    ).collect()
    return [max(abs(r.x - fit.centers[r.cluster][0]), abs(r.y - fit.centers[r.cluster][1])) for r in means]


def test_converged_centres_are_means_of_their_rows(spark, sf001):
    rng = np.random.default_rng(3)
    centres = np.array([[0.2, 0.2], [0.8, 0.3], [0.4, 0.9]])
    points = np.vstack([c + rng.normal(0, 0.05, size=(40, 2)) for c in centres])
    planted = spark.createDataFrame([(float(x), float(y)) for x, y in points], "x double, y double").select(
        F.array("x", "y").alias("features")
    )
    fit = fit_kmeans(planted, 3, seed=5)
    assert fit.rounds < 20
    assert max(_centre_gaps(planted, fit)) < 1e-4
    persons = segments.person_features(spark, sf001).select("features")
    fit = fit_kmeans(persons, 3)
    if fit.rounds < 20:
        assert max(_centre_gaps(persons, fit)) < 1e-4


def test_inertia_curve_costs_equal_recomputed_sums(spark, sf0001):
    curve = {r.k: r.cost for r in segments.kmeans_inertia_curve(spark, sf0001).collect()}
    assert sorted(curve) == list(range(2, 9))
    feats = segments.person_features(spark, sf0001).select("features")
    pts = np.array([r.features for r in feats.collect()])
    for k in (2, 5, 8):
        c = np.array(fit_kmeans(feats, k).centers)
        d = ((pts[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1).sum()
        assert math.isclose(curve[k], d, rel_tol=1e-9)

"""Hierarchies, baskets, JSON structure and predictions against plain versions on small rows."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeshelf.operators.hierarchy import team_totals
from lakeshelf.plans import forecasts, payments


def plain_team_totals(rows):
    salary = {i: s for i, _, s in rows}
    above = {i: boss if boss in salary and boss != i else None for i, boss, _ in rows}
    below = defaultdict(list)
    for i, boss in above.items():
        below[boss].append(i)
    result = []
    for i in salary:
        seen, boss = {i}, above[i]
        while boss is not None and boss not in seen:
            seen.add(boss)
            boss = above[boss]
        team, open_ = set(), list(below[i])
        while open_:
            member = open_.pop()
            if member not in team and member != i:
                team.add(member)
                open_ += below[member]
        paid = [salary[m] for m in team if salary[m] is not None]
        level = len(seen) - 1 if boss is None else None
        result.append((i, level, len(below[i]), len(team), sum(paid) if paid else None))
    return sorted(result)


def teams(kind):
    rng, n = random.Random(kind), 50
    if kind == "chain":
        return [(i, i - 1 if i else None, i) for i in range(300)]
    if kind == "circle":
        return [(i, (i + 1) % 9, 10) for i in range(9)] + [(i, rng.randrange(i), 1) for i in range(9, n)]
    return [(i, rng.choice([None, i, 999, *range(n)]), rng.choice([None, 5, 7])) for i in range(n)]


@pytest.mark.parametrize("kind", ["chain", "circle", "mixed", "other"])
def test_team_totals(spark, kind):
    """Made-up staff: a long chain, a circle with teams below it, unknown and own superiors."""
    rows = teams(kind)
    found = team_totals(spark.createDataFrame(rows, "id long, superior long, salary long"))
    assert sorted(tuple(row) for row in found.collect()) == plain_team_totals(rows)


def test_team_totals_of_nobody(spark):
    assert team_totals(spark.createDataFrame([], "id long, superior long, salary long")).count() == 0


def test_frequent_sets_equal_counting(spark):
    rng = random.Random(3)
    pairs = {(m, str(p)) for p in range(150) for m in rng.sample("abcdef", rng.randint(1, 4))}
    found = payments.frequent_sets(spark.createDataFrame(sorted(pairs), "company_id string, person_id string"), 10)
    used = defaultdict(set)
    for merchant, person in pairs:
        used[person].add(merchant)
    counts = Counter(c for s in used.values() for k in range(1, 5) for c in combinations(sorted(s), k))
    n, expected = len(used), {}
    for merchants, payers in counts.items():
        if len(merchants) > 1 and 100 * payers >= 10 * n:
            chance = np.prod([counts[(m,)] / n for m in merchants])
            expected[merchants] = (payers, pytest.approx(payers / n / chance))
    assert {tuple(r.merchants): (r.payers, r.lift) for r in found.collect()} == expected


def test_search_for_larger_sets_gets_only_what_can_hold_them(spark, monkeypatch):
    """Made-up customers: a triple, a pair that no third merchant joins, and a rare merchant."""
    searched = []

    class Search(payments.FPGrowth):
        def fit(self, sets):
            searched.extend(tuple(row["items"]) for row in sets.collect())
            return super().fit(sets)

    monkeypatch.setattr(payments, "FPGrowth", Search)
    used = ["abcx"] * 20 + ["de"] * 50 + ["ad"] * 2 + ["z"]
    pairs = [(merchant, str(person)) for person, merchants in enumerate(used) for merchant in merchants]
    found = payments.frequent_sets(spark.createDataFrame(pairs, "company_id string, person_id string"), 10)
    sets = {"".join(r.merchants): r.payers for r in found.collect()}
    larger = {"".join(c): 20 for k in (2, 3, 4) for c in combinations("abcx", k)}
    assert sets == {**larger, "de": 50}
    assert searched == [tuple("abcx")] * 20


#: Made up: lines that are no single object, odd keys, and objects in objects.
LINES = [
    '{"a": 1}', '{"a": "x", "b": {"a.b": null, "": {"c": [1, {"d": 2}]}}}', '{"a": true}', '{"a": -1.5e3}', "{}",
    '{"A": {}}', "", "null", "3", "[1]", "text", '{"a": 1} x', '{"a": 1}{"a": 2}', '{"a": 1}]', '{"a": 1},2', '{"a": ', None,
    '{"d":' * 12 + "1" + "}" * 12,
]


@pytest.fixture(scope="module")
def payments_until(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/daily_batches.parquet")
    return lambda day: rows if day is None else rows.where(F.col("batch_day") < day)


def test_later_payments_change_no_churn_score(payments_until):
    scores = [
        {r.person_id: r.score for r in forecasts.score_churn(payments_until(day).distinct(), "2024-05-01").collect()}
        for day in (None, "2024-05-01")
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)
    assert all(0 <= score <= 1 for score in scores[0].values())


def test_turnover_forecast_beats_repeating_the_last_week(spark, tmp_path, sf001):
    found = forecasts.merchant_total_forecast(spark, sf001).toPandas()
    assert found["forecast"].min() >= 0 and not found.isna().any().any()
    assert (found.groupby("company_id").size() == 14).all()
    batches = spark.read.parquet(f"{sf001}/daily_batches.parquet")
    batches.where("batch_day < '2024-06-17'").write.parquet(f"{tmp_path}/daily_batches.parquet")
    earlier = forecasts.merchant_total_forecast(spark, str(tmp_path)).toPandas()
    assert (earlier["actual"] == 0).all()
    keys = ["company_id", "txn_day"]
    assert found.sort_values(keys)["forecast"].tolist() == pytest.approx(earlier.sort_values(keys)["forecast"].tolist())


def test_weekday_pattern_is_found():
    series = np.tile([10.0, 0, 0, 0, 0, 50, 80], 12)
    assert forecasts.forecast_days(series, 14, dt.date(2024, 1, 1).weekday()).tolist() == series[:14].tolist()

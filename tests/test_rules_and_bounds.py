"""Boundaries of the quality rules, bands and scalar functions on rows built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from lakeshelf.functions.expressions import weighted_score, whole_number
from lakeshelf.operators.modeling import extract_companies, extract_fact, extract_persons, star_join
from lakeshelf.operators.quality import COMPLETE_TRANSACTION, RELAXED, STRICT
from lakeshelf.operators.relational import delete_where, keep_first_by, update_where
from lakeshelf.operators.reports import band_reports, report_base
from lakeshelf.sources import schemas

NAN = float("nan")


def _persons(spark, rows):
    return spark.createDataFrame(rows, "person_id string, person_name string, age int, salary double")


def test_age_bounds_are_open(spark):
    df = _persons(spark, [("a", "n", a, 100.0) for a in (None, 0, 1, 59, 60)])
    for profile in (STRICT, RELAXED):
        kept = sorted(r.age for r in profile.person.apply(df).collect())
        assert kept == [1, 59]


def test_salary_bounds(spark):
    df = _persons(spark, [("a", "n", 30, s) for s in (-1.0, 0.0, 10000.0, 10001.0, 100000.0, NAN, None)])
    assert sorted(r.salary for r in STRICT.person.apply(df).collect()) == [0.0, 10000.0]
    assert sorted(r.salary for r in RELAXED.person.apply(df).collect()) == [0.0, 10000.0, 10001.0]


def test_name_required_only_in_strict(spark):
    df = _persons(spark, [("a", None, 30, 100.0)])
    assert STRICT.person.apply(df).count() == 0
    assert RELAXED.person.apply(df).count() == 1


def _txn(spark, amounts):
    return spark.createDataFrame(
        [("p", "c", a, "2024-01-01") for a in amounts],
        "person_id string, company_id string, amount double, txn_date string",
    )


def test_amount_bounds_per_rule_set(spark):
    df = _txn(spark, [None, NAN, 0.0, 1.0, 10000.0, 100000.0])
    strict = sorted(r.amount for r in STRICT.transaction.apply(df).collect())
    relaxed = sorted(r.amount for r in RELAXED.transaction.apply(df).collect())
    complete = sorted(r.amount for r in COMPLETE_TRANSACTION.apply(df).collect())
    assert strict == [0.0, 1.0]
    assert relaxed == [1.0, 10000.0]
    assert complete == [1.0, 10000.0, 100000.0]


def test_risk_scores_closed_unit_range(spark):
    rows = [("c", s, 0.5, 0.5) for s in (None, -0.01, 0.0, 1.0, 1.01, NAN)]
    df = spark.createDataFrame(rows, schemas.RISK)
    assert sorted(r.score_1 for r in STRICT.risk.apply(df).collect()) == [0.0, 1.0]
    no_id = spark.createDataFrame([(None, 0.5, 0.5, 0.5)], schemas.RISK)
    assert STRICT.risk.apply(no_id).count() == 0
    assert RELAXED.risk.apply(no_id).count() == 1


def test_weighted_score(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (0.0, 1.0, 0.0), (None, 1.0, 1.0)], "a double, b double, c double")
    got = [r.w for r in df.select(weighted_score(["a", "b", "c"]).alias("w")).collect()]
    assert got[0] == 1.0
    assert math.isclose(got[1], 3 / 7, rel_tol=0, abs_tol=1e-15)
    assert got[2] is None


def test_quarantine_reason_is_first_failing_rule(spark):
    df = spark.createDataFrame(
        [(None, None, None), ("p", None, 5.0), ("p", "c", None), ("p", "c", NAN), ("p", "c", -1.0), ("p", "c", 5.0)],
        "person_id string, company_id string, amount double",
    )
    reasons = [r.reason for r in df.select(STRICT.transaction.first_failure().alias("reason")).collect()]
    assert reasons == [
        "person_id_missing",
        "company_id_missing",
        "amount_missing",
        "amount_out_of_range",
        "amount_out_of_range",
        None,
    ]


def _docs(spark, rows):
    return spark.createDataFrame(rows, schemas.DOCUMENT)


def _doc(pid, name, age, salary, amount, company=("4", "TIENDAS NUBIA SAC")):
    return ((pid, name, age, salary), company, (amount, "2024-02-01"))


def test_bands_and_report_amount(spark):
    docs = _docs(
        spark,
        [
            _doc("1", "a", 39, 5000.0, 501.0),
            _doc("2", "b", 40, 2499.0, 501.0),
            _doc("3", "c", 40, 2500.0, 501.0),
            _doc("4", "d", 59, 10000.0, 501.0),
            _doc("5", "e", 35, 2000.0, 500.0),
        ],
    )
    risk = spark.createDataFrame([(str(i), 0.5, 0.5, 0.5) for i in range(1, 6)], schemas.RISK)
    wide = star_join(
        STRICT.transaction.apply(extract_fact(docs)),
        STRICT.person.apply(extract_persons(docs)),
        extract_companies(docs),
        STRICT.risk.apply(risk),
    )
    got = {r.person_id: r.report for r in band_reports(report_base(wide, "TIENDAS NUBIA SAC")).collect()}
    assert got == {"1": 1, "3": 2, "4": 3}


def test_repeated_documents_and_conflicting_versions(spark):
    same = _doc("1", "a", 35, 2000.0, 600.0)
    docs = _docs(spark, [same, same, _doc("2", "b", 35, 2000.0, 600.0), _doc("2", "b", 35, 2100.0, 700.0)])
    persons = STRICT.person.apply(extract_persons(docs))
    assert persons.filter("person_id = '1'").count() == 1
    assert extract_companies(docs).count() == 1
    risk = spark.createDataFrame([("1", 0.5, 0.5, 0.5), ("2", 0.5, 0.5, 0.5)], schemas.RISK)
    wide = star_join(extract_fact(docs), persons, extract_companies(docs), risk)
    assert wide.filter("person_id = '1'").count() == 2
    # Person 2 has two versions, so each of their two transactions appears twice.
    assert wide.filter("person_id = '2'").count() == 4


def test_age_sixty_never_reaches_report_three(spark):
    docs = _docs(spark, [_doc("1", "a", 60, 5000.0, 900.0)])
    assert STRICT.person.apply(extract_persons(docs)).count() == 0


def test_string_id_compared_as_number(spark):
    df = spark.createDataFrame([("10",), ("3",), ("x",), ("07",), (None,)], "id string")
    kept = sorted(r.id for r in df.filter(whole_number("id") > 3).collect())
    assert kept == ["07", "10"]


def test_update_and_delete_leave_null_condition_rows(spark):
    df = spark.createDataFrame([(None, 2000.0, "p"), (40, 2000.0, "p"), (20, 2000.0, "p")], "age int, salary double, phone string")
    cond = (F.col("age") > 30) & (F.col("salary") > 1000)
    updated = update_where(df, cond, {"phone": F.lit("999")}).collect()
    assert [r.phone for r in updated] == ["p", "999", "p"]
    kept = delete_where(df, cond).collect()
    assert sorted((r.age is None, r.age) for r in kept) == [(False, 20), (True, None)]


def test_keep_first_by_picks_smallest_order(spark):
    df = spark.createDataFrame([("a", 3, "x"), ("a", 1, "y"), (None, 5, "z"), (None, 2, "w")], "k string, o int, v string")
    got = {r.k: r.v for r in keep_first_by(df, ["k"], "o").collect()}
    assert got == {"a": "y", None: "w"}

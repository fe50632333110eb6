"""Laws checked on generated rows: idempotence, complements and equal formulations."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import weighted_score
from lakeshelf.functions.udfs import emit_records, struct_udf
from lakeshelf.operators.quality import COMPLETE_TRANSACTION, STRICT
from lakeshelf.operators.relational import delete_where
from lakeshelf.plans.banking import _python_weighted_risk, keep_complete

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.just(float("nan")), st.floats(-200000, 200000, allow_nan=False))
ids = st.one_of(st.none(), st.sampled_from(["1", "2", "07", "", "N/D"]))
scores = st.one_of(st.none(), st.floats(-0.5, 1.5, allow_nan=False))
txn_rows = st.lists(st.tuples(ids, ids, amounts, st.one_of(st.none(), st.just("2024-01-01"))), max_size=30)
TXN = "person_id string, company_id string, amount double, txn_date string"


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@SETTINGS
@given(txn_rows)
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, TXN)
    once = STRICT.transaction.apply(df)
    twice = STRICT.transaction.apply(once)
    assert sorted(map(_key, once.collect()), key=repr) == sorted(map(_key, twice.collect()), key=repr)


@SETTINGS
@given(txn_rows)
def test_quarantine_and_silver_partition_the_input(spark, rows):
    df = spark.createDataFrame(rows, TXN)
    passing, failing = STRICT.transaction.split(df)
    assert passing.count() + failing.count() == len(rows)
    assert STRICT.transaction.split(passing)[1].count() == 0


@SETTINGS
@given(txn_rows)
def test_deleted_plus_kept_equals_input(spark, rows):
    df = spark.createDataFrame(rows, TXN)
    cond = F.col("amount") > 100
    kept = delete_where(df, cond).count()
    deleted = df.filter(F.coalesce(cond, F.lit(False))).count()
    assert kept + deleted == len(rows)


@SETTINGS
@given(txn_rows)
def test_record_callback_equals_native_rule(spark, rows):
    df = spark.createDataFrame(rows, TXN)
    native = sorted(map(_key, COMPLETE_TRANSACTION.apply(df).collect()), key=repr)
    emitted = sorted(map(_key, emit_records(df, keep_complete).collect()), key=repr)
    assert native == emitted


@SETTINGS
@given(st.lists(st.tuples(scores, scores, scores), max_size=30))
def test_struct_udf_equals_native_formula(spark, rows):
    df = spark.createDataFrame(rows, "s1 double, s2 double, s3 double")
    out = df.select(
        struct_udf(_python_weighted_risk, ["s1", "s2", "s3"], "double").alias("u"),
        weighted_score(["s1", "s2", "s3"]).alias("n"),
    ).collect()
    for r in out:
        assert (r.u is None and r.n is None) or r.u == r.n


person_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["1", "2", "10"])),
        st.one_of(st.none(), st.integers(0, 100)),
        st.one_of(st.none(), st.floats(-10, 30000, allow_nan=False)),
    ),
    max_size=30,
)


@SETTINGS
@given(person_rows, st.integers(0, 80), st.floats(0, 20000, allow_nan=False))
def test_sql_and_dataframe_forms_agree(spark, rows, min_age, min_salary):
    from lakeshelf.operators.relational import sql_over_views

    df = spark.createDataFrame(rows, "person_id string, age int, salary double")
    by_sql = sql_over_views(
        spark,
        "SELECT * FROM people WHERE age > ? AND salary > ? AND person_id IS NOT NULL",
        {"people": df},
        args=[min_age, min_salary],
    )
    by_frame = df.filter((F.col("age") > min_age) & (F.col("salary") > min_salary) & F.col("person_id").isNotNull())
    assert sorted(map(repr, by_sql.collect())) == sorted(map(repr, by_frame.collect()))


keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
left_rows = st.lists(st.tuples(keys, st.integers(0, 5)), max_size=20)
right_rows = st.lists(st.tuples(keys, st.integers(0, 5)), max_size=20)


@SETTINGS
@given(left_rows, right_rows, st.sampled_from(["left", "right", "full"]))
def test_outer_join_equals_native_outer_join(spark, lrows, rrows, how):
    from lakeshelf.operators.relational import outer_join

    left = spark.createDataFrame(lrows, "lk string, lv int")
    right = spark.createDataFrame(rrows, "rk string, rv int")
    ours = outer_join(left, right, "lk", "rk", how)
    native = left.join(right, left["lk"] == right["rk"], how)
    assert sorted(map(repr, ours.collect())) == sorted(map(repr, native.collect()))


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 50), st.integers(0, 9)), max_size=30))
def test_keep_first_by_equals_brute_force(spark, rows):
    from lakeshelf.operators.relational import keep_first_by

    # Make the order column unique within each key, so the first row is well defined.
    seen, unique_rows = set(), []
    for k, o, v in rows:
        if (k, o) not in seen:
            seen.add((k, o))
            unique_rows.append((k, o, v))
    df = spark.createDataFrame(unique_rows, "k string, o int, v int")
    got = {(r.k, r.o, r.v) for r in keep_first_by(df, ["k"], "o").collect()}
    best = {}
    for k, o, v in unique_rows:
        if k not in best or o < best[k][0]:
            best[k] = (o, v)
    assert got == {(k, o, v) for k, (o, v) in best.items()}



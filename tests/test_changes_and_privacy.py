"""Table changes, erasure, pseudonyms, refreshed reports and waiting transactions."""

from __future__ import annotations

import glob
import hashlib
import hmac
import random
from collections import Counter

import pytest
from conftest import sql_rows
from pyspark.sql import functions as F

from lakeshelf.operators.relational import table_changes
from lakeshelf.plans import banking, privacy, refresh
from lakeshelf.streaming.ingest import PendingPayers
from lakeshelf.workspace import shared_root


def test_risk_cube_matches_sql(spark, sf001):
    columns, expected = sql_rows(sf001, banking.RISK_REPORT_CUBE_SQL)
    found = banking.risk_report_cube(spark, sf001)
    assert found.columns == columns
    found = {tuple(row)[:3]: tuple(row)[3:] for row in found.collect()}
    assert len(found) == len(expected)
    for *key, n, persons, risk in expected:
        rows, estimate, mean = found[tuple(key)]
        assert rows == n and mean == pytest.approx(risk)
        assert abs(estimate - persons) <= (1 if persons < 100 else persons / 20)


def test_table_changes_lead_from_old_to_new(spark):
    """Made-up rows with repeats, nulls, NaN and spaces."""
    rng = random.Random(2)
    cells = [[None, "x", "x ", ""], [None, 0.0, 1.5, float("nan")]]
    tables = [[(rng.choice("abcdefgh"), *map(rng.choice, cells)) for _ in range(30)] for _ in range(2)]
    tables[1] = tables[0][:15] + tables[1][:10]
    old, new = (spark.createDataFrame(rows, "id string, t string, d double") for rows in tables)

    def bag(rows):
        return Counter(repr(tuple(row)) for row in rows)

    def values(rows, key, i):
        return Counter(repr(row[i]) for row in rows if row[0] == key)

    found = table_changes(old, new, "id").collect()
    copies = {repr(tuple(row)[:3]): row.copies for row in found}
    difference = {k: bag(tables[1])[k] - bag(tables[0])[k] for k in bag(tables[0]) | bag(tables[1])}
    assert copies == {k: n for k, n in difference.items() if n}
    for row in found:
        ids = [{r[0] for r in rows} for rows in tables]
        changed = [c for i, c in enumerate(("id", "t", "d")) if values(tables[0], row.id, i) != values(tables[1], row.id, i)]
        assert row.changed_columns == (changed if row.id in ids[0] & ids[1] else None)
    back = {repr(tuple(row)[:3]): -row.copies for row in table_changes(new, old, "id").collect()}
    assert back == copies
    assert table_changes(old, old.orderBy(F.rand(1)), "id").count() == 0


def test_erasure_leaves_other_rows_as_they_were(spark, tmp_path, sf0001):
    paths = {name: f"{tmp_path}/{name}" for name in privacy.person_columns()}
    for name, path in paths.items():
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(path)
    erased = spark.createDataFrame([("1",), ("2",), ("unknown",)], "person_id string")
    before = spark.read.parquet(f"{sf0001}/daily_batches.parquet").where("NOT coalesce(person_id IN ('1', '2'), false)")
    account = {row.table_name: row for row in privacy.erase_persons(spark, paths, erased).collect()}
    left = spark.read.parquet(paths["daily_batches"])
    assert account["daily_batches"].rows_erased > 0
    assert left.exceptAll(before).isEmpty() and before.exceptAll(left).isEmpty()
    again = privacy.erase_persons(spark, paths, erased).collect()
    assert [(row.rows_erased, row.rows_left) for row in again] == [(0, account[row.table_name].rows_left) for row in again]


def test_pseudonyms_need_the_secret(spark, sf0001):
    ids = spark.createDataFrame([("1",), ("ñ",), (None,)], "id string")
    found = [row[0] for row in ids.select(privacy.pseudonym("id", b"key")).collect()]
    assert found == ["p-" + hmac.new(b"key", i.encode(), hashlib.sha256).hexdigest() for i in ("1", "ñ")] + [None]
    counts = privacy.pseudonymous_copy(spark, sf0001, b"key").groupBy().sum("person_rows", "batch_rows").head()
    batches = spark.read.parquet(f"{sf0001}/daily_batches.parquet")
    assert counts[1] == batches.where("person_id IS NOT NULL").count()


def test_reports_stay_current_day_by_day(spark, tmp_path, sf001):
    docs, risk = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("bank_docs", "credit_risk"))
    merchant, day = banking.REPORT_MERCHANT, refresh.add_source_day
    whole = refresh.refresh_reports(spark, docs, risk, f"{tmp_path}/whole", merchant)
    for until in ("2024-02-10", "2024-02-11", "2024-02-11", "2024-12-31"):
        some = day(docs).where(F.col("file_day") <= until).drop("file_day")
        steps = refresh.refresh_reports(spark, some, risk, f"{tmp_path}/steps", merchant)
        if until == "2024-02-11":
            _, expected = sql_rows(sf001, banking.MEDALLION_STRICT_REPORTS_SQL.replace(
                "FROM bank_docs", "FROM (SELECT * FROM bank_docs WHERE split_part(source_file, '/', 3) <= '2024-02-11')"
            ))
            found = refresh.current_reports(spark, f"{tmp_path}/steps").collect()
            assert Counter(map(tuple, found)) == Counter(expected)
    assert sorted(map(tuple, steps.collect())) == sorted(map(tuple, whole.collect()))
    assert steps.groupBy("report").sum("rows_added").count() == 3


@pytest.mark.parametrize("payers_first", [True, False])
def test_waiting_transactions_are_released_once(spark, tmp_path, sf0001, payers_first):
    batches = spark.read.parquet(f"{sf0001}/daily_batches.parquet")
    docs = spark.read.parquet(f"{sf0001}/bank_docs.parquet")
    stream = PendingPayers(spark, f"{tmp_path}/stream")

    def deliver(month, rows, landing, column, add):
        part = rows.where(F.col(column).contains(month) if month else ~F.col(column).rlike("2024-0[12]-"))
        part.repartition(2, column).write.mode("append").format("json" if landing == "docs" else "parquet").save(f"{tmp_path}/{landing}")
        add(f"{tmp_path}/{landing}", 1)

    for month in ("2024-02-", "2024-01-", None):
        steps = [
            lambda m=month: deliver(m, docs, "docs", "source_file", stream.add_documents),
            lambda m=month: deliver(m, batches, "batches", "file_name", stream.add_transactions),
        ]
        for step in steps if payers_first else steps[::-1]:
            step()
    good = batches.distinct().where("person_id IS NOT NULL AND company_id IS NOT NULL AND amount >= 0 AND amount < 10000")
    persons = docs.select("person.*").where(
        "person_id IS NOT NULL AND person_name IS NOT NULL AND salary BETWEEN 0 AND 10000 AND age > 0 AND age < 60"
    )
    columns = ["person_id", "company_id", "amount", "batch_day", "file_name"]
    expected = good.join(persons.select("person_id").distinct(), "person_id", "left_semi").select(columns)
    released, waiting = stream.released(), stream.waiting().select(columns)
    assert Counter(released.select(columns).collect()) == Counter(expected.collect())
    assert Counter(released.select(columns).unionAll(waiting).collect()) == Counter(good.select(columns).collect())
    assert released.select("person_id", "person_name", "age", "salary").distinct().exceptAll(persons.distinct()).isEmpty()


def test_arriving_transactions_are_written_once(spark, tmp_path, sf0001):
    batches = spark.read.parquet(f"{sf0001}/daily_batches.parquet").distinct()
    batches.write.parquet(f"{tmp_path}/batches")

    def copies():
        pattern = f"{shared_root(spark)}/lakeshelf/arrived-transactions-*"
        return len(glob.glob(pattern))

    before = copies()
    stream = PendingPayers(spark, f"{tmp_path}/stream")
    stream.add_transactions(f"{tmp_path}/batches")
    good = batches.where("person_id IS NOT NULL AND company_id IS NOT NULL AND amount >= 0 AND amount < 10000").count()
    assert copies() == before
    assert stream.waiting().count() == good and stream.released().count() == 0

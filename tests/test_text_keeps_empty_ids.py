"""Jobs that pass through text files keep empty text apart from null, and own one set of tables."""

from __future__ import annotations

from collections import Counter

from lakeshelf.plans import banking, extracts, maintenance
from lakeshelf.sources.writers import NULL_TEXT, write_delimited

#: Made up: an empty, a missing and a padded id.
ROWS = [("", "7", 2000.0, "2024-01-01"), (None, "07", 3000.0, "2024-01-02"), (" a", None, 10.0, "2024-01-02")]


def bag(df):
    return Counter(tuple(row) for row in df.collect())


def test_large_amounts_keep_their_ids(spark, tmp_path):
    batches = spark.createDataFrame(ROWS, "person_id string, company_id string, amount double, batch_day string")
    write_delimited(batches, f"{tmp_path}/batches", null_value=NULL_TEXT)
    assert bag(extracts.amount_extract(spark, f"{tmp_path}/batches", f"{tmp_path}/out")) == Counter(ROWS[:2])


def test_a_second_run_replaces_the_landing_zone(spark, tmp_path):
    batches = spark.createDataFrame(ROWS, "person_id string, company_id string, amount double, batch_day string")
    persons = [("", "Ana", None, "", "2020-01-01", 30, 1.5, None)]
    columns = "person_id string, name string, phone string, email string, joined_on string, age int, salary double, employer_id string"
    write_delimited(spark.createDataFrame(persons, columns), f"{tmp_path}/persons", null_value=NULL_TEXT)
    write_delimited(spark.createDataFrame([("1", "")], "company_id string, company_name string"), f"{tmp_path}/companies", null_value=NULL_TEXT)
    for rows in (batches, batches.where("batch_day > '2024-01-01'")):
        write_delimited(rows, f"{tmp_path}/days", partition_by=["batch_day"], null_value=NULL_TEXT)
        landed = maintenance.rebuild_landing_zone(
            spark, f"{tmp_path}/persons", f"{tmp_path}/companies", f"{tmp_path}/days", f"{tmp_path}/zones", "staged", "landed"
        )
        assert bag(landed) == bag(rows)
        assert bag(spark.table("landed.persons")) == Counter(persons)
        spark.sql("DROP DATABASE landed CASCADE")  # as if a new session knew nothing of it


def test_a_second_run_replaces_the_risk_table(spark, sf0001):
    first, second = banking.silver_risk_load(spark, sf0001), banking.silver_risk_load(spark, sf0001)
    assert first.inputFiles()[0].rsplit("/", 1)[0] == second.inputFiles()[0].rsplit("/", 1)[0]
    assert second.count() == spark.read.parquet(f"{sf0001}/credit_risk.parquet").where(
        "client_id IS NOT NULL AND score_1 BETWEEN 0 AND 1 AND score_2 BETWEEN 0 AND 1 AND score_3 BETWEEN 0 AND 1"
    ).count()

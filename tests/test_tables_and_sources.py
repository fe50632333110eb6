"""Catalog-table maintenance and readers exercised on rows and files made here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshelf.operators import tables
from lakeshelf.plans import maintenance
from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_delimited, read_json_lines, read_lake_table, read_xml
from lakeshelf.sources.writers import replace_lake_table, write_delimited, write_lake_table, write_xml
from lakeshelf.workspace import new_workspace


def _persons(spark):
    # Made-up person rows for the test, including padding spaces, accents and empty text.
    return spark.createDataFrame(
        [
            ("1", " Ana Peña ", "900", "ana@example.org", "2020-01-31", 31, 1200.0, "1"),
            ("2", "José", None, "", "31/01/2020", None, 900.0, "2"),
            ("2", "José", None, "", "31/01/2020", None, 900.0, "2"),
        ],
        schemas.PERSON,
    )


def test_truncate_reload_empties_then_loads(spark):
    db, _ = maintenance.scratch_database(spark, "t-truncate")
    table = f"{db}.staging"
    tables.columnar_table(spark, table, schemas.PERSON)
    tables.append_by_position(_persons(spark), table)
    tables.truncate_reload(_persons(spark).filter(F.lit(False)), table)
    assert spark.table(table).count() == 0
    tables.truncate_reload(_persons(spark).limit(1), table)
    assert spark.table(table).count() == 1


def test_inferred_and_declared_json(spark):
    path = f"{new_workspace(spark, 't-json')}/docs"
    # Made-up documents for the test; the second has an undeclared key and no company.
    spark.createDataFrame(
        [
            ('{"person": {"person_id": "7", "age": 30}, "company": {"company_id": "07"}, "txn": {"amount": 5}}',),
            ('{"person": {"person_id": "8"}, "txn": {"amount": 1.5}, "channel": "web"}',),
        ],
        "value string",
    ).write.text(path)
    inferred = read_json_lines(spark, path)
    assert set(inferred.columns) == {"person", "company", "txn", "channel"}
    declared = read_json_lines(spark, path, schemas.DOCUMENT).collect()
    assert declared[0].company.company_id == "07" and declared[0].txn.amount == 5.0
    assert declared[1].company is None and declared[1].person.age is None


def test_latin1_pipe_text_round_trip(spark):
    path = f"{new_workspace(spark, 't-latin1')}/persons"
    write_delimited(_persons(spark), path, sep="|", encoding="ISO-8859-1")
    back = read_delimited(spark, path, schema=schemas.PERSON, sep="|", encoding="ISO-8859-1").collect()
    assert sorted(r.name for r in back) == [" Ana Peña ", "José", "José"]
    assert all(r.email is None for r in back if r.person_id == "2")


def test_replace_lake_table_from_itself(spark):
    path = f"{new_workspace(spark, 't-lake')}/persons"
    staging = f"{new_workspace(spark, 't-lake-stage')}/staged"
    write_lake_table(_persons(spark), path)
    current = read_lake_table(spark, path, schema=schemas.PERSON)
    replace_lake_table(current.filter(F.col("person_id") == "2"), path, staging)
    assert read_lake_table(spark, path, schema=schemas.PERSON).count() == 2


def test_literal_insert_widens_whole_numbers(spark):
    db, _ = maintenance.scratch_database(spark, "t-insert")
    table = f"{db}.short"
    tables.columnar_table(spark, table, schemas.PERSON_SHORT)
    # A quote inside a bound value stays data.
    maintenance.insert_values(spark, table, [("X1", "O'Brien", 40, 1500), ("X2", None, 41, 2500)])
    rows = sorted(spark.table(table).collect())
    assert [(r.person_id, r.name, r.salary) for r in rows] == [("X1", "O'Brien", 1500.0), ("X2", None, 2500.0)]


def test_compaction_keeps_rows_and_limits_files(spark, monkeypatch):
    """Made-up loads: repeated rows, a null day, a day with an odd name, and one large day."""
    db, _ = maintenance.scratch_database(spark, "t-compact")
    table = maintenance.day_partitioned_table(spark, f"{db}.daily")
    rows = spark.range(6000).selectExpr(
        "cast(id % 50 AS string) AS person_id", "'1' AS company_id", "rand(3) AS amount",
        "element_at(array('2024-01-01', null, 'a b:+%/c'), cast(if(id < 5000, 1, 1 + id % 3) AS int)) AS batch_day",
    )
    rows = rows.unionByName(rows.limit(20))
    tables.append_partitions(rows.repartition(12), table)
    tables.append_partitions(spark.createDataFrame([("1", "2", 3.0, "2024-02-02")], spark.table(table).schema), table)
    before = sorted(map(repr, spark.table(table).collect()))

    def files():
        return {r.batch_day: r.files for r in tables.partition_inventory(spark, table, "batch_day").collect()}

    assert files()["2024-01-01"] == files()[None] == 12

    switch, target = tables._quote, 20_000
    seen = []

    def failing(text):
        seen.append(text)
        if "_compacted-" in text and sum("_compacted-" in t for t in seen) == 2:
            raise OSError("made-up failure between two switches")
        return switch(text)

    with monkeypatch.context() as patched:
        patched.setattr(tables, "_quote", failing)
        with pytest.raises(OSError):
            tables.compact_partitions(spark, table, "batch_day", target)
    assert sorted(map(repr, tables.refresh(spark, table).collect())) == before

    assert tables.compact_partitions(spark, table, "batch_day", target) >= 1
    assert sorted(map(repr, spark.table(table).collect())) == before
    left = files()
    assert 1 < left["2024-01-01"] < 12 and left[None] == left["a b:+%/c"] == left["2024-02-02"] == 1
    assert tables.compact_partitions(spark, table, "batch_day", target) == 0
    tables.append_partitions(rows.where("batch_day = '2024-01-01'").limit(5), table)
    assert spark.table(table).count() == len(before) + 5


def test_compaction_spreads_small_partitions_over_tasks(spark):
    """Made-up days that fit into one file of the target size together."""
    db, _ = maintenance.scratch_database(spark, "t-compact-tasks")
    table = maintenance.day_partitioned_table(spark, f"{db}.daily")
    day = "concat('2024-01-', 10 + id % 20) AS batch_day"
    tables.append_partitions(spark.range(400).selectExpr("'1' AS a", "'2' AS b", "rand(3) AS c", day).repartition(3), table)
    size = tables.crowded_partitions(spark, table, "batch_day", 128 << 20).agg(F.sum("size")).head()[0]
    assert tables.compact_partitions(spark, table, "batch_day", size) == 20
    task = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    assert spark.table(table).select(task).distinct().count() >= 8
    assert spark.table(table).count() == 400


def test_large_xml_file_is_read_by_many_tasks(spark, tmp_path):
    """Made-up documents: tags inside texts, line breaks, and documents without any field."""
    rows = [
        {"person": {"person_id": f" 0{i}", "person_name": "</doc>\n<doc>é/>"}, "txn": {"amount": float(i)}} if i % 3 else {}
        for i in range(300)
    ]
    path = f"{tmp_path}/docs"
    write_xml(spark.createDataFrame(rows, schemas.DOCUMENT).coalesce(1), path, "doc", "docs")
    with open(f"{tmp_path}/other.xml", "w") as file:
        file.write('<docs><doc/><doc a="/>"><txn><amount>1</amount></txn><person/></doc><doc>\n</doc></docs>')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        for file, least in ((path, 5), (f"{tmp_path}/other.xml", 1)):
            split = read_xml(spark, file, "doc", schemas.DOCUMENT)
            whole = read_xml(spark, file, "doc", schemas.DOCUMENT, whole_files=True)
            assert split.rdd.getNumPartitions() >= least
            assert sorted(map(repr, split.collect())) == sorted(map(repr, whole.collect()))
        assert read_xml(spark, path, "doc", schemas.DOCUMENT).count() == 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

"""Person versions, lookups as of a day, merges into the person table and column profiles."""

from __future__ import annotations

from datetime import date

from lakeshelf.plans import history, maintenance
from lakeshelf.sources import schemas
from lakeshelf.sources.writers import write_lake_table
from lakeshelf.workspace import new_workspace


def _documents(spark, rows):
    """Made-up documents of (person_id, name, age, salary, day)."""
    return spark.createDataFrame([((p, n, a, s), ("1", "SHOP"), (5.0, d)) for p, n, a, s, d in rows], schemas.DOCUMENT)


def _versions(spark):
    return history.person_versions(
        _documents(
            spark,
            [
                ("1", "Ana", 30, 900.0, "2024-01-10"),
                ("1", "Ana", 30, 900.0, "15/01/2024"),
                ("1", "Ana", 30, 950.0, "2024-01-20"),
                ("1", "Ana", 30, 100.0, "2024-01-20"),  # the higher salary is that day's version
                ("1", "Ana", 30, 900.0, "2024-02-01"),  # an earlier version returns
                ("1", "Ana", 30, 10.0, "2024-02-30"),  # no such day
                ("2", "Luz", 61, 900.0, "2024-01-10"),  # fails the age rule
            ],
        )
    )


def test_versions_follow_each_other_without_gaps(spark):
    rows = sorted(tuple(r) for r in _versions(spark).collect())
    assert sorted((r[3], r[4], r[5]) for r in rows) == sorted(
        [
            (900.0, date(2024, 1, 10), date(2024, 1, 19)),
            (950.0, date(2024, 1, 20), date(2024, 1, 31)),
            (900.0, date(2024, 2, 1), None),
        ],
        key=lambda r: (r[0], r[1]),
    )


def test_facts_get_the_version_of_their_day(spark):
    days = ["2024-01-09", "2024-01-10", "2024-01-31", "2024-01-31", "2024-03-01", "N/A", None]
    facts = spark.createDataFrame([("1", d) for d in days] + [(None, days[1]), ("9", days[1])], "person_id string, d string")
    rows = history.with_version_as_of(facts, _versions(spark), "d").collect()
    assert len(rows) == len(days) + 2
    found = {(r.person_id, r.d): r.salary for r in rows}
    assert {k: v for k, v in found.items() if v is not None} == {
        ("1", "2024-01-10"): 900.0, ("1", "2024-01-31"): 950.0, ("1", "2024-03-01"): 900.0,
    }


def test_merging_versions_twice_changes_nothing_more(spark):
    path = f"{new_workspace(spark, 't-merge')}/persons"
    persons = [("1", "old", "5", "a@b", "x", 1, 1.0, "3"), ("1", "other", None, None, None, 2, 2.0, None), (None, "?", None, None, None, None, None, None)]
    write_lake_table(spark.createDataFrame(persons, schemas.PERSON), path)
    source = _versions(spark).unionByName(history.person_versions(_documents(spark, [("7", "Eva", 20, 5.0, "2024-01-01")])))
    once = sorted(map(repr, maintenance.merge_persons(spark, path, source).collect()))
    rows = {(r.person_id, r.phone): (r.name, r.age, r.salary) for r in maintenance.merge_persons(spark, path, source).collect()}
    assert rows == {
        ("1", "5"): ("Ana", 30, 900.0), ("1", None): ("Ana", 30, 900.0), (None, None): ("?", None, None), ("7", None): ("Eva", 20, 5.0),
    }
    assert once == sorted(map(repr, maintenance.merge_persons(spark, path, source).collect()))

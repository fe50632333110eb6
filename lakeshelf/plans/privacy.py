"""Data protection: erasing customers from every table, and copies that hide who they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.jsonlines import single_value
from lakeshelf.sources.readers import read_lake_table, read_table
from lakeshelf.sources.writers import replace_lake_table
from lakeshelf.workspace import new_workspace, written

MASKED_PHONE, MASKED_EMAIL = "999999999", "DUMMY@GMAIL.COM"


def _line_person() -> Column:
    """The text at ``person.person_id`` of a line that is exactly one JSON object."""
    value = single_value(F.col("line"))
    found = F.try_variant_get(value, "$.person.person_id", "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(found, "$", "string"))


def person_columns() -> dict[str, Column]:
    """Where each table names the person that a row belongs to."""
    return {
        "bank_docs": F.col("person.person_id"),
        "daily_batches": F.col("person_id"),
        "credit_risk": F.col("client_id"),
        "doc_lines": _line_person(),
    }


def erased_persons(before: DataFrame, after: DataFrame) -> DataFrame:
    """``person_id`` of the persons of which no row is left."""
    return before.select("person_id").distinct().join(after.select("person_id"), "person_id", "left_anti")


def erase_persons(spark: SparkSession, paths: dict[str, str], erased: DataFrame) -> DataFrame:
    """Remove every row of the ``erased (person_id)`` persons from the lake tables at ``paths``.

    Each table keeps its old contents until the new ones are written in full, and no copy of the
    erased rows afterwards. Returns an account per table: ``table_name, rows_before, rows_erased,
    rows_left, unassigned``, the last being rows left that name no person. A second run removes
    nothing.
    """
    gone = written(erased.select(F.col("person_id").alias("gone_id")), "erased-persons")
    account = []
    for name, path in paths.items():
        table = read_lake_table(spark, path)
        named = table.withColumn("row_person", person_columns()[name])
        before = table.count()
        kept = named.join(gone, F.col("row_person") == F.col("gone_id"), "left_anti")
        replace_lake_table(kept.select(*table.columns), path, new_workspace(spark, "erasure"))
        left = read_lake_table(spark, path, schema=table.schema).agg(
            F.count("*"), F.count_if(person_columns()[name].isNull())
        ).head()
        account.append((name, before, before - left[0], *left))
    return spark.createDataFrame(
        account, "table_name string, rows_before bigint, rows_erased bigint, rows_left bigint, unassigned bigint"
    )


def pseudonym(person: Column | str, secret: bytes) -> Column:
    """A keyed digest (HMAC with SHA-256) of an id; null stays null."""
    key = secret.ljust(64, b"\0") if len(secret) <= 64 else None
    if key is None:
        raise ValueError("the secret may have 64 bytes at most")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    text = F.col(person) if isinstance(person, str) else person
    digest = F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))
    return F.concat(F.lit("p-"), F.sha2(F.concat(outer, digest), 256))


def pseudonymised(tables: dict[str, DataFrame], secret: bytes) -> dict[str, DataFrame]:
    """Persons, risk, documents and batches without names, contacts and ids, row by row."""
    persons, risk, documents, batches = (
        tables[name] for name in ("persons", "credit_risk", "bank_docs", "daily_batches")
    )
    person = F.col("person").withField("person_id", pseudonym("person.person_id", secret)).withField(
        "person_name", F.lit(None).cast("string")
    )
    return {
        "persons": persons.withColumns({
            "person_id": pseudonym("person_id", secret), "name": F.lit(None).cast("string"),
            "phone": F.when(F.col("phone").isNotNull(), MASKED_PHONE),
            "email": F.when(F.col("email").isNotNull(), MASKED_EMAIL),
        }),
        "credit_risk": risk.withColumn("client_id", pseudonym("client_id", secret)),
        "bank_docs": documents.withColumn("person", person),
        "daily_batches": batches.withColumn("person_id", pseudonym("person_id", secret)),
    }


def pseudonymous_copy(spark: SparkSession, data_dir: str, secret: bytes | None = None) -> DataFrame:
    """Copy the customer tables for analysts, and count each pseudonym's rows in the copies.

    Whoever has the ``secret`` can link pseudonyms to ids; by default it is taken from the setting
    ``lakeshelf.pseudonym.secret``, and one for demonstration where that is unset.
    """
    secret = secret or spark.conf.get("lakeshelf.pseudonym.secret", "for demonstration only").encode()
    names = {"persons": "person_id", "credit_risk": "client_id", "bank_docs": "person.person_id", "daily_batches": "person_id"}
    root, counted = new_workspace(spark, "pseudonymous"), []
    copies = pseudonymised({name: read_table(spark, data_dir, name) for name in names}, secret)
    for name, column in names.items():
        copies[name].write.parquet(f"{root}/{name}")
        copy = spark.read.schema(copies[name].schema).parquet(f"{root}/{name}")
        counted.append(copy.select(F.col(column).alias("pseudonym"), F.lit(name).alias("table")))
    rows = zip(names, ("person_rows", "risk_rows", "document_rows", "batch_rows"), strict=True)
    return (
        reduce(DataFrame.unionByName, counted).where("pseudonym IS NOT NULL")
        .groupBy("pseudonym").agg(*[F.count_if(F.col("table") == name).alias(column) for name, column in rows])
    )

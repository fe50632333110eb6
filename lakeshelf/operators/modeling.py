"""Entity modelling: split nested documents into a fact and dimensions, and join a star.

A transaction document nests the payer (``person``), the merchant (``company``) and the
transaction (``txn``). The fact keeps one row per document, repeats included, because
identical transactions are legitimate. Dimensions are the distinct whole tuples seen in the
documents, so an id seen with two versions yields two rows; :func:`dimension_conflicts`
reports such ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import weighted_score
from lakeshelf.workspace import written

PERSON_FIELDS = ("person_id", "person_name", "age", "salary")
COMPANY_FIELDS = ("company_id", "company_name")
TXN_FIELDS = ("amount", "txn_date")
FLAT_DOCUMENT = PERSON_FIELDS + COMPANY_FIELDS + TXN_FIELDS
FACT_FIELDS = ("person_id", "company_id", "amount", "txn_date")

# Wide-table columns, in order.
WIDE_FIELDS = (
    "person_id",
    "person_name",
    "age",
    "salary",
    "risk_weighted",
    "company_id",
    "company_name",
    "amount",
    "txn_date",
)


def _leaf(struct: str, field: str) -> Column:
    # A null struct yields null in each of its fields.
    return F.col(f"{struct}.{field}").alias(field)


def lift_nested(docs: DataFrame, keep: tuple[str, ...] = ("source_file",)) -> DataFrame:
    """Document struct fields as top-level columns named after their leaves."""
    cols = [_leaf("person", f) for f in PERSON_FIELDS]
    cols += [_leaf("company", f) for f in COMPANY_FIELDS]
    cols += [_leaf("txn", f) for f in TXN_FIELDS]
    cols += [F.col(k) for k in keep if k in docs.columns]
    return docs.select(*cols)


def extract_fact(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One transaction row per document, keyed by the payer and merchant ids."""
    cols = [
        _leaf("person", "person_id"),
        _leaf("company", "company_id"),
        _leaf("txn", "amount"),
        _leaf("txn", "txn_date"),
    ] + [F.col(k) for k in keep]
    return docs.select(*cols)


def extract_dimension(docs: DataFrame, struct: str, fields: tuple[str, ...]) -> DataFrame:
    """Distinct whole tuples of one nested struct (``person`` or ``company``)."""
    return docs.select(*[_leaf(struct, f) for f in fields]).distinct()


def extract_persons(docs: DataFrame) -> DataFrame:
    return extract_dimension(docs, "person", PERSON_FIELDS)


def extract_companies(docs: DataFrame) -> DataFrame:
    return extract_dimension(docs, "company", COMPANY_FIELDS)


def score_risk(risk: DataFrame) -> DataFrame:
    """Risk rows keyed by ``client_id`` with the weighted score, not de-duplicated."""
    return risk.select(
        "client_id", weighted_score(["score_1", "score_2", "score_3"]).alias("risk_weighted")
    )


def star_join(
    transactions: DataFrame, persons: DataFrame, companies: DataFrame, risk: DataFrame
) -> DataFrame:
    """The wide table: transaction ⋈ company ⋈ person ⋈ risk, all inner, exact string ids.

    Every matching combination is a row. Persons and their risk are joined first and written,
    so the fact meets payers in a single join, in which adaptive execution can split a payer
    with a large share of the fact. The merchant dimension joins before it: Spark broadcasts
    it while it is small, and a filter on it (one merchant) cuts the fact before the shuffle.
    """
    t = transactions.alias("t")
    c = companies.alias("c")
    scored = score_risk(risk)
    payers = persons.join(scored, persons["person_id"] == scored["client_id"]).drop("client_id")
    p = written(payers, "payers").alias("p")
    return (
        t.join(c, F.col("t.company_id") == F.col("c.company_id"), "inner")
        .join(p, F.col("t.person_id") == F.col("p.person_id"), "inner")
        .select(
            F.col("p.person_id").alias("person_id"),
            F.col("p.person_name").alias("person_name"),
            F.col("p.age").alias("age"),
            F.col("p.salary").alias("salary"),
            F.col("p.risk_weighted").alias("risk_weighted"),
            F.col("c.company_id").alias("company_id"),
            F.col("c.company_name").alias("company_name"),
            F.col("t.amount").alias("amount"),
            F.col("t.txn_date").alias("txn_date"),
        )
    )


def dimension_conflicts(persons: DataFrame, companies: DataFrame) -> DataFrame:
    """Ids holding more than one version in the person or company dimension.

    Columns ``entity``, ``id`` and ``versions`` (distinct tuples for that id). Dimensions
    are already distinct, so a count per id is the number of versions.
    """
    def conflicts(df: DataFrame, entity: str, key: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("id"))
            .agg(F.count(F.lit(1)).alias("versions"))
            .filter(F.col("versions") > 1)
            .select(F.lit(entity).alias("entity"), "id", "versions")
        )

    return conflicts(persons, "person", "person_id").unionByName(
        conflicts(companies, "company", "company_id")
    )

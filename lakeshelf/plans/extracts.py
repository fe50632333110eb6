"""Extracts from text files: parameterised SQL over typed text, and JSON of unknown schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.operators.relational import sql_over_views
from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_delimited, read_json_lines
from lakeshelf.sources.writers import NULL_TEXT, write_delimited

LARGE_AMOUNTS = """
SELECT person_id, company_id, amount, batch_day AS txn_date
FROM batches
WHERE amount > :min_amount AND NOT isnan(amount) AND try_cast(company_id AS BIGINT) > :min_company
"""


def amount_extract(
    spark: SparkSession, batches_text: str, out: str, min_amount: float = 1500, min_company: int = 3
) -> DataFrame:
    """Large amounts at merchants whose id, read as a whole number, exceeds ``min_company``.

    Reads headed pipe text under the declared batch schema into a view, binds both
    thresholds by name, writes the result as headed pipe text and returns it read back. Null is
    written as ``NULL_TEXT`` in both, so empty text stays apart from it.
    """
    batches = read_delimited(spark, batches_text, schema=schemas.DATED_BATCH, sep="|", null_value=NULL_TEXT)
    result = sql_over_views(
        spark, LARGE_AMOUNTS, {"batches": batches}, {"min_amount": min_amount, "min_company": min_company}
    )
    write_delimited(result, out, sep="|", null_value=NULL_TEXT)
    columns = "person_id string, company_id string, amount double, txn_date string"
    return read_delimited(spark, out, schema=columns, sep="|", null_value=NULL_TEXT)


def inferred_documents(spark: SparkSession, path: str) -> DataFrame:
    """The fields of nested JSON documents as columns, with types inferred from all documents.

    A field that no document has is null under its declared type.
    """
    docs = read_json_lines(spark, path)
    columns = []
    for struct in schemas.DOCUMENT:
        inferred = docs.schema[struct.name].dataType if struct.name in docs.columns else None
        for field in struct.dataType:
            if field.name in getattr(inferred, "names", ()):
                columns.append(F.col(f"{struct.name}.{field.name}").alias(field.name))
            else:
                kind = "bigint" if field.dataType.typeName() == "integer" else field.dataType
                columns.append(F.lit(None).cast(kind).alias(field.name))
    return docs.select(*columns)

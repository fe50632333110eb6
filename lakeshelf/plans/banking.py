"""Jobs over the transaction documents (``bank_docs``) and the risk file (``credit_risk``).

Each job is a function of ``(spark, data_dir)``. The ``*_SQL`` constants state the same
results in plain SQL over the tables (as views named after them); the tests compare the
jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import day_from_text, iso_date, stable_mean, stable_sum, weighted_score
from lakeshelf.functions.udfs import emit_records, struct_udf
from lakeshelf.operators.jsonlines import tag_document_lines
from lakeshelf.operators.modeling import (
    FLAT_DOCUMENT,
    dimension_conflicts,
    extract_fact,
    lift_nested,
    score_risk,
    star_join,
)
from lakeshelf.operators.quality import COMPLETE_TRANSACTION, RELAXED, STRICT
from lakeshelf.operators.reports import band_of, band_summary, orphan_transactions
from lakeshelf.plans.medallion import (
    add_source_day,
    csv_band_reports,
    medallion_reports,
    silver_companies,
    silver_persons,
    silver_risk,
    silver_transactions,
)
from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_lake_table, read_parquet, read_table, read_uri
from lakeshelf.sources.writers import write_lake_table, write_parquet
from lakeshelf.streaming.ingest import read_checked
from lakeshelf.workspace import fixed_workspace, new_workspace, written

# The merchant whose transactions the band reports cover, by exact name.
REPORT_MERCHANT = "TIENDAS NUBIA SAC"


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bank_docs")


def _risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_risk")


# ---------------------------------------------------------------- simple document queries

def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of transaction documents, repeats and rows with null fields included."""
    return _docs(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


COUNT_ROWS_SQL = "SELECT count(*)::BIGINT AS n FROM bank_docs"


def lift_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document struct fields lifted to top-level columns named after their leaves."""
    return lift_nested(_docs(spark, data_dir))


FLAT_DOCS_SQL = """
SELECT person.person_id AS person_id, person.person_name AS person_name,
       person.age AS age, person.salary AS salary,
       company.company_id AS company_id, company.company_name AS company_name,
       txn.amount AS amount, txn.txn_date AS txn_date, source_file
FROM bank_docs
"""
LIFT_NESTED_FIELDS_SQL = FLAT_DOCS_SQL


def filter_required_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose person id, merchant id and transaction date are all present."""
    flat = lift_nested(_docs(spark, data_dir))
    return flat.filter(
        F.col("person_id").isNotNull() & F.col("company_id").isNotNull() & F.col("txn_date").isNotNull()
    )


FILTER_REQUIRED_PRESENT_SQL = f"""
SELECT * FROM ({FLAT_DOCS_SQL}) d
WHERE person_id IS NOT NULL AND company_id IS NOT NULL AND txn_date IS NOT NULL
"""


def filter_equals(spark: SparkSession, data_dir: str, merchant: str = REPORT_MERCHANT) -> DataFrame:
    """Documents of one merchant by exact, case-sensitive name."""
    return lift_nested(_docs(spark, data_dir)).where(F.col("company_name") == F.lit(merchant))


FILTER_EQUALS_SQL = f"""
SELECT * FROM ({FLAT_DOCS_SQL}) d WHERE company_name = '{REPORT_MERCHANT}'
"""


def clean_complete_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with all four fields present and a positive (non-NaN) amount."""
    return COMPLETE_TRANSACTION.apply(extract_fact(_docs(spark, data_dir)))


COMPLETE_TRANSACTIONS_SQL = """
SELECT person.person_id AS person_id, company.company_id AS company_id,
       txn.amount AS amount, txn.txn_date AS txn_date
FROM bank_docs
WHERE person.person_id IS NOT NULL AND company.company_id IS NOT NULL
  AND txn.amount IS NOT NULL AND txn.txn_date IS NOT NULL
  AND NOT isnan(txn.amount) AND txn.amount > 0
"""
CLEAN_COMPLETE_TRANSACTIONS_SQL = COMPLETE_TRANSACTIONS_SQL


def keep_complete(record: dict, emit) -> None:
    """Record callback: emit a transaction when all four fields are present and amount > 0."""
    amount = record.get("amount")
    if (
        record.get("person_id") is not None
        and record.get("company_id") is not None
        and record.get("txn_date") is not None
        and amount is not None
        and amount == amount  # NaN is not a valid amount
        and amount > 0
    ):
        emit(record)


def emit_complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete-transaction rule run as a per-record callback over Arrow batches."""
    fact = extract_fact(_docs(spark, data_dir))
    return emit_records(fact, keep_complete)


EMIT_RECORDS_SQL = COMPLETE_TRANSACTIONS_SQL


def _python_weighted_risk(scores) -> float | None:
    s1, s2, s3 = scores
    if s1 is None or s2 is None or s3 is None:
        return None
    return (2.0 * s1 + 3.0 * s2 + 2.0 * s3) / 7.0


def struct_udf_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted risk computed by a Python function that receives the three scores packed."""
    risk = _risk(spark, data_dir)
    score = struct_udf(_python_weighted_risk, ["score_1", "score_2", "score_3"], "double")
    return risk.select("client_id", score.alias("risk_weighted"))


def native_weighted_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same weighted risk as a native column expression."""
    return _risk(spark, data_dir).select(
        "client_id", weighted_score(["score_1", "score_2", "score_3"]).alias("risk_weighted")
    )


STRUCT_UDF_RISK_SQL = """
SELECT client_id, (2 * score_1 + 3 * score_2 + 2 * score_3) / 7 AS risk_weighted FROM credit_risk
"""


def read_parquet_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents read with the nested schema stored in their Parquet files."""
    return read_parquet(spark, f"{data_dir.rstrip('/')}/bank_docs.parquet")


READ_PARQUET_SQL = "SELECT person, company, txn, source_file FROM bank_docs"


def read_object_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The documents read by URI; a local folder is addressed as a ``file://`` URI."""
    base = root or data_dir
    if "://" not in base:
        base = "file://" + base
    return read_uri(spark, base, "bank_docs.parquet", "parquet")


READ_OBJECT_STORE_SQL = READ_PARQUET_SQL


def read_overwritten_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A lake table first written with every risk row, then overwritten with the strict ones."""
    path = f"{new_workspace(spark, 'lake-risk')}/credit_risk"
    risk = read_parquet(spark, f"{data_dir.rstrip('/')}/credit_risk.parquet", schemas.RISK)
    write_lake_table(risk, path)
    write_lake_table(silver_risk(risk, STRICT), path)
    return read_lake_table(spark, path, schema=schemas.RISK)


STRICT_RISK_SQL = """
SELECT client_id, score_1, score_2, score_3 FROM credit_risk
WHERE client_id IS NOT NULL
  AND score_1 BETWEEN 0 AND 1 AND NOT isnan(score_1)
  AND score_2 BETWEEN 0 AND 1 AND NOT isnan(score_2)
  AND score_3 BETWEEN 0 AND 1 AND NOT isnan(score_3)
"""
READ_LAKE_TABLE_SQL = STRICT_RISK_SQL


# ---------------------------------------------------------------- silver loads

def silver_risk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk rows to the silver risk table under the strict rules; empty ids are kept.

    The table has a fixed place for each input, where a run replaces what the last one wrote.
    """
    path = f"{fixed_workspace(spark, 'silver', data_dir)}/risk"
    write_parquet(silver_risk(read_parquet(spark, f"{data_dir}/credit_risk.parquet", schemas.RISK), STRICT), path)
    return read_parquet(spark, path, schemas.RISK)


SILVER_RISK_LOAD_SQL = STRICT_RISK_SQL


def silver_documents_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze documents to silver transactions, persons and companies; returns transactions."""
    root = new_workspace(spark, "silver-docs")
    docs = read_parquet(spark, f"{data_dir}/bank_docs.parquet", schemas.LANDED_DOCUMENT)
    base = f"{root}/silver"
    write_parquet(silver_transactions(docs, STRICT), f"{base}/transactions")
    write_parquet(silver_persons(docs, STRICT), f"{base}/persons")
    write_parquet(silver_companies(docs, STRICT), f"{base}/companies")
    return read_parquet(spark, f"{base}/transactions")


STRICT_TRANSACTIONS_SQL = """
SELECT person.person_id AS person_id, company.company_id AS company_id,
       txn.amount AS amount, txn.txn_date AS txn_date
FROM bank_docs
WHERE person.person_id IS NOT NULL AND company.company_id IS NOT NULL
  AND txn.amount IS NOT NULL AND NOT isnan(txn.amount)
  AND txn.amount >= 0 AND txn.amount < 10000
"""
SILVER_DOCUMENTS_LOAD_SQL = STRICT_TRANSACTIONS_SQL


def document_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into silver transactions and a quarantine with the first broken rule.

    One pass over the documents: each row is tagged with its outcome and written
    partitioned by it, so the silver table and the quarantine are two folders of the same
    write. Counts per reason are written beside them. Returns the quarantine.
    """
    root = new_workspace(spark, "quarantine")
    fact = extract_fact(_docs(spark, data_dir), keep=("source_file",))
    tagged = fact.withColumn("reason", STRICT.transaction.first_failure()).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    )
    checked = f"{root}/checked/transactions"
    write_parquet(tagged, checked, partition_by=["status"])
    quarantine = read_checked(spark, checked, "quarantined")
    counts = quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    write_parquet(counts, f"{root}/checked/quarantine_counts")
    return quarantine.select("person_id", "company_id", "amount", "txn_date", "source_file", "reason")


DOCUMENT_QUARANTINE_SQL = """
SELECT * FROM (
  SELECT person.person_id AS person_id, company.company_id AS company_id,
         txn.amount AS amount, txn.txn_date AS txn_date, source_file,
         CASE WHEN person.person_id IS NULL THEN 'person_id_missing'
              WHEN company.company_id IS NULL THEN 'company_id_missing'
              WHEN txn.amount IS NULL THEN 'amount_missing'
              WHEN isnan(txn.amount) OR txn.amount < 0 OR txn.amount >= 10000 THEN 'amount_out_of_range'
         END AS reason
  FROM bank_docs
) q WHERE reason IS NOT NULL
"""


def merchant_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and transaction date over strict silver transactions."""
    txn = silver_transactions(_docs(spark, data_dir), STRICT)
    return txn.groupBy("company_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"),
        stable_sum("amount").alias("amount_sum"),
        F.min("amount").alias("amount_min"),
        F.max("amount").alias("amount_max"),
        stable_mean("amount").alias("amount_avg"),
    )


MERCHANT_DAILY_SUMMARY_SQL = f"""
SELECT company_id, txn_date, count(*)::BIGINT AS n, round(sum(amount), 6) AS amount_sum,
       min(amount) AS amount_min, max(amount) AS amount_max,
       round(sum(amount), 6) / count(amount) AS amount_avg
FROM ({STRICT_TRANSACTIONS_SQL}) t
GROUP BY company_id, txn_date
"""


# ---------------------------------------------------------------- the flagship and its audits

def medallion_strict_reports(
    spark: SparkSession, data_dir: str, merchant: str = REPORT_MERCHANT
) -> DataFrame:
    """Bronze → strict silver → weighted risk → star join → gold band reports."""
    root = new_workspace(spark, "medallion")
    return medallion_reports(spark, _docs(spark, data_dir), _risk(spark, data_dir), root, merchant, STRICT)


def relaxed_reports_csv(spark: SparkSession, data_dir: str, merchant: str = REPORT_MERCHANT) -> DataFrame:
    """Relaxed rules, weighted risk, star join; reports as Latin-1 pipe text per folder."""
    root = new_workspace(spark, "relaxed-reports")
    return csv_band_reports(
        spark, _docs(spark, data_dir), _risk(spark, data_dir), root, merchant, RELAXED
    )


def _silver_cte(person_rule: str, txn_rule: str, risk_rule: str) -> str:
    return f"""
WITH t AS (
  SELECT person.person_id AS person_id, company.company_id AS company_id,
         txn.amount AS amount, txn.txn_date AS txn_date
  FROM bank_docs
  WHERE person.person_id IS NOT NULL AND company.company_id IS NOT NULL
    AND txn.amount IS NOT NULL AND NOT isnan(txn.amount) AND {txn_rule}
), p AS (
  SELECT DISTINCT person.person_id AS person_id, person.person_name AS person_name,
         person.age AS age, person.salary AS salary
  FROM bank_docs
  WHERE person.person_id IS NOT NULL AND person.salary IS NOT NULL
    AND NOT isnan(person.salary) AND person.age > 0 AND person.age < 60 AND {person_rule}
), c AS (
  SELECT DISTINCT company.company_id AS company_id, company.company_name AS company_name
  FROM bank_docs WHERE company.company_id IS NOT NULL
), r AS (
  SELECT client_id, (2 * score_1 + 3 * score_2 + 2 * score_3) / 7 AS risk_weighted
  FROM credit_risk
  WHERE score_1 BETWEEN 0 AND 1 AND NOT isnan(score_1)
    AND score_2 BETWEEN 0 AND 1 AND NOT isnan(score_2)
    AND score_3 BETWEEN 0 AND 1 AND NOT isnan(score_3) AND {risk_rule}
), wide AS (
  SELECT p.person_id, p.person_name, p.age, p.salary, r.risk_weighted,
         c.company_id, c.company_name, t.amount, t.txn_date
  FROM t JOIN c ON t.company_id = c.company_id
         JOIN p ON t.person_id = p.person_id
         JOIN r ON t.person_id = r.client_id
), reports AS (
  SELECT * FROM (
    SELECT CAST(CASE
             WHEN age BETWEEN 30 AND 39 AND salary BETWEEN 1000 AND 5000 THEN 1
             WHEN age BETWEEN 40 AND 49 AND salary BETWEEN 2500 AND 7000 THEN 2
             WHEN age BETWEEN 50 AND 60 AND salary BETWEEN 3500 AND 10000 THEN 3
           END AS INTEGER) AS report, *
    FROM wide WHERE amount > 500 AND company_name = '{REPORT_MERCHANT}'
  ) x WHERE report IS NOT NULL
)
"""


STRICT_SILVER_CTE = _silver_cte(
    "person.person_name IS NOT NULL AND person.salary BETWEEN 0 AND 10000",
    "txn.amount >= 0 AND txn.amount < 10000",
    "client_id IS NOT NULL",
)
RELAXED_SILVER_CTE = _silver_cte(
    "person.salary >= 0 AND person.salary < 100000",
    "txn.amount > 0 AND txn.amount < 100000",
    "TRUE",
)
_REPORT_COLUMNS = (
    "report, person_id, person_name, age, salary, risk_weighted, company_id, company_name, amount, txn_date"
)
MEDALLION_STRICT_REPORTS_SQL = STRICT_SILVER_CTE + f"SELECT {_REPORT_COLUMNS} FROM reports"
RELAXED_REPORTS_CSV_SQL = RELAXED_SILVER_CTE + f"SELECT {_REPORT_COLUMNS} FROM reports"


def report_band_summary(spark: SparkSession, data_dir: str, merchant: str = REPORT_MERCHANT) -> DataFrame:
    """Per report of the strict flagship: rows, distinct people, total amount, mean risk."""
    reports = medallion_strict_reports(spark, data_dir, merchant)
    return band_summary(spark, reports)


REPORT_BAND_SUMMARY_SQL = STRICT_SILVER_CTE + """
, bands AS (SELECT * FROM (VALUES (1), (2), (3)) v(report))
SELECT b.report::INTEGER AS report, count(x.report)::BIGINT AS n,
       count(DISTINCT x.person_id)::BIGINT AS persons,
       round(sum(x.amount), 6) AS amount_sum,
       round(sum(x.risk_weighted), 9) / count(x.risk_weighted) AS risk_avg
FROM bands b LEFT JOIN reports x ON b.report = x.report
GROUP BY b.report
"""


def orphan_transactions_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict silver transactions that reach no wide-table row, with the first missing partner."""
    docs = _docs(spark, data_dir)
    return orphan_transactions(
        silver_transactions(docs, STRICT),
        silver_persons(docs, STRICT),
        silver_companies(docs, STRICT),
        silver_risk(_risk(spark, data_dir), STRICT),
    )


ORPHAN_TRANSACTIONS_SQL = STRICT_SILVER_CTE + """
SELECT t.person_id, t.company_id, t.amount, t.txn_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM p WHERE p.person_id = t.person_id) THEN 'no_person'
            WHEN NOT EXISTS (SELECT 1 FROM c WHERE c.company_id = t.company_id) THEN 'no_company'
            ELSE 'no_risk' END AS reason
FROM t
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.person_id = t.person_id)
   OR NOT EXISTS (SELECT 1 FROM c WHERE c.company_id = t.company_id)
   OR NOT EXISTS (SELECT 1 FROM r WHERE r.client_id = t.person_id)
"""


def dimension_version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with more than one version in silver persons or companies."""
    docs = _docs(spark, data_dir)
    root = new_workspace(spark, "dimension-versions")
    write_parquet(silver_persons(docs, STRICT), f"{root}/silver/persons")
    write_parquet(silver_companies(docs, STRICT), f"{root}/silver/companies")
    return dimension_conflicts(
        read_parquet(spark, f"{root}/silver/persons"), read_parquet(spark, f"{root}/silver/companies")
    )


DIMENSION_VERSION_CONFLICTS_SQL = STRICT_SILVER_CTE + """
SELECT 'person' AS entity, person_id AS id, count(*)::BIGINT AS versions FROM p
GROUP BY person_id HAVING count(*) > 1
UNION ALL
SELECT 'company' AS entity, company_id AS id, count(*)::BIGINT AS versions FROM c
GROUP BY company_id HAVING count(*) > 1
"""


# ---------------------------------------------------------------- raw JSON Lines

def json_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON Lines parsed under the document schema; bad lines quarantined verbatim.

    One pass writes both outcomes, partitioned by status: good lines as bronze documents,
    bad lines (file, line number, raw text) as the quarantine. The good rows are returned
    flattened, read back from storage.
    """
    root = new_workspace(spark, "json-lines")
    out = f"{root}/landing/checked_lines"
    tagged = tag_document_lines(read_table(spark, data_dir, "doc_lines"))
    write_parquet(tagged, out, partition_by=["status"])
    stored = read_parquet(spark, out, tagged.schema).filter(F.col("status") == "parsed")
    return lift_nested(stored, keep=("file_name", "line_no")).select("file_name", "line_no", *FLAT_DOCUMENT)


JSON_LINES_PARSE_SQL = """
WITH l AS (
  SELECT file_name, line_no, line FROM doc_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
), k AS (
  SELECT *,
    coalesce(json_type(line, '$.person') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(line, '$.company') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(line, '$.txn') IN ('OBJECT', 'NULL'), true)
    AND coalesce(json_type(line, '$.person.person_id') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(line, '$.person.person_name') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(line, '$.person.age') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(line, '$.person.salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(line, '$.company.company_id') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(line, '$.company.company_name') IN ('VARCHAR', 'NULL'), true)
    AND coalesce(json_type(line, '$.txn.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), true)
    AND coalesce(json_type(line, '$.txn.txn_date') IN ('VARCHAR', 'NULL'), true) AS good
  FROM l
)
SELECT file_name, line_no,
       json_extract_string(line, '$.person.person_id') AS person_id,
       json_extract_string(line, '$.person.person_name') AS person_name,
       CAST(json_extract(line, '$.person.age') AS INTEGER) AS age,
       CAST(json_extract(line, '$.person.salary') AS DOUBLE) AS salary,
       json_extract_string(line, '$.company.company_id') AS company_id,
       json_extract_string(line, '$.company.company_name') AS company_name,
       CAST(json_extract(line, '$.txn.amount') AS DOUBLE) AS amount,
       json_extract_string(line, '$.txn.txn_date') AS txn_date
FROM k WHERE good
"""


def late_document_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze file day: documents, those dated before the file day, and their lag in days.

    The file day comes from the document's bronze path; the transaction date counts only
    in ``YYYY-MM-DD`` form. ``max_lag_days`` and ``avg_lag_days`` cover the late ones.
    """
    docs = add_source_day(_docs(spark, data_dir).select("source_file", F.col("txn.txn_date").alias("txn_date")))
    lag = F.datediff(F.try_to_date("file_day"), iso_date("txn_date"))
    late = F.when(lag > 0, lag)
    return (
        docs.groupBy("file_day")
        .agg(
            F.count(F.lit(1)).alias("documents"),
            F.count(late).alias("late"),
            F.max(late).alias("max_lag_days"),
            F.avg(late).alias("avg_lag_days"),
        )
    )


LATE_DOCUMENT_LAG_SQL = r"""
WITH d AS (
  SELECT regexp_extract(source_file, '(\d{4}-\d{2}-\d{2})/[^/]*$', 1) AS file_day,
         CASE WHEN regexp_full_match(txn.txn_date, '\d{4}-\d{2}-\d{2}')
              THEN try_cast(txn.txn_date AS DATE) END AS txn_day
  FROM bank_docs
), l AS (
  SELECT file_day,
         CASE WHEN date_diff('day', txn_day, try_cast(file_day AS DATE)) > 0
              THEN date_diff('day', txn_day, try_cast(file_day AS DATE))::INTEGER END AS lag
  FROM d
)
SELECT file_day, count(*)::BIGINT AS documents, count(lag)::BIGINT AS late,
       max(lag) AS max_lag_days, avg(lag) AS avg_lag_days
FROM l GROUP BY file_day
"""


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids seen under more than one name spelling, with the rows carrying each.

    Documents are first counted per (id, spelling), a partial aggregate; ids with several
    spellings are then found from those counts, so no id's raw rows meet in one task.
    """
    docs = _docs(spark, data_dir).select(
        F.col("company.company_id").alias("company_id"), F.col("company.company_name").alias("company_name")
    )
    spellings = (
        docs.filter(F.col("company_id").isNotNull() & F.col("company_name").isNotNull())
        .groupBy("company_id", "company_name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    variants = spellings.groupBy("company_id").agg(F.count(F.lit(1)).alias("variants")).filter("variants > 1")
    return spellings.join(variants, "company_id").select("company_id", "company_name", "rows", "variants")


MERCHANT_NAME_VARIANTS_SQL = """
WITH s AS (
  SELECT company.company_id AS company_id, company.company_name AS company_name, count(*) AS rows
  FROM bank_docs WHERE company.company_id IS NOT NULL AND company.company_name IS NOT NULL
  GROUP BY 1, 2
), v AS (SELECT company_id, count(*) AS variants FROM s GROUP BY 1 HAVING count(*) > 1)
SELECT s.company_id, s.company_name, s.rows::BIGINT AS rows, v.variants::BIGINT AS variants
FROM s JOIN v ON s.company_id = v.company_id
"""


def person_activity_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payer: first and last transaction day, active days and days since the last one.

    Over strict silver transactions with an ISO transaction date. "Since" is measured to the
    latest transaction day in the data, found by one global aggregate (a single value
    reaches the driver). Each payer's days are aggregated with a partial aggregate first.
    """
    txn = silver_transactions(_docs(spark, data_dir), STRICT).withColumn("_day", iso_date("txn_date"))
    dated = txn.filter(F.col("_day").isNotNull())
    as_of = dated.agg(F.max("_day")).first()[0]
    per_person = dated.groupBy("person_id").agg(
        F.min("_day").alias("first_day"),
        F.max("_day").alias("last_day"),
        F.countDistinct("_day").alias("active_days"),
    )
    return per_person.withColumn(
        "days_since_last", F.datediff(F.lit(as_of), F.col("last_day"))
    )


PERSON_ACTIVITY_RECENCY_SQL = r"""
WITH t AS (
  SELECT person.person_id AS person_id,
         CASE WHEN regexp_full_match(txn.txn_date, '\d{4}-\d{2}-\d{2}')
              THEN try_cast(txn.txn_date AS DATE) END AS d
  FROM bank_docs
  WHERE person.person_id IS NOT NULL AND company.company_id IS NOT NULL
    AND txn.amount IS NOT NULL AND NOT isnan(txn.amount)
    AND txn.amount >= 0 AND txn.amount < 10000
), dated AS (SELECT * FROM t WHERE d IS NOT NULL)
SELECT person_id, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d)::BIGINT AS active_days,
       date_diff('day', max(d), (SELECT max(d) FROM dated))::INTEGER AS days_since_last
FROM dated GROUP BY person_id
"""


def band_risk_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and report band: rows and mean weighted risk, every merchant at once.

    The strict wide table is built without a merchant filter (transactions above 500);
    rows are tagged with their band and aggregated per (merchant, band) with a partial
    aggregate, so a hot merchant costs one row per task before the shuffle.
    """
    docs = _docs(spark, data_dir)
    wide = star_join(
        silver_transactions(docs, STRICT),
        silver_persons(docs, STRICT),
        silver_companies(docs, STRICT),
        silver_risk(_risk(spark, data_dir), STRICT),
    ).filter(F.col("amount") > 500)
    tagged = wide.withColumn("report", band_of()).filter(F.col("report").isNotNull())
    return tagged.groupBy("company_id", "company_name", "report").agg(
        F.count(F.lit(1)).alias("n"), stable_mean("risk_weighted", 9).alias("risk_avg")
    )


BAND_RISK_BY_MERCHANT_SQL = _silver_cte(
    "person.person_name IS NOT NULL AND person.salary BETWEEN 0 AND 10000",
    "txn.amount >= 0 AND txn.amount < 10000",
    "client_id IS NOT NULL",
).replace(
    "FROM wide WHERE amount > 500 AND company_name = 'TIENDAS NUBIA SAC'", "FROM wide WHERE amount > 500"
) + """
SELECT company_id, company_name, report, count(*)::BIGINT AS n,
       round(sum(risk_weighted), 9) / count(risk_weighted) AS risk_avg
FROM reports GROUP BY company_id, company_name, report
"""


CUBE_KEYS = ("report", "company_id", "month")


def risk_cube(reports: DataFrame) -> DataFrame:
    """Rows, distinct persons and mean weighted risk per report, merchant and month, and in every
    combination of them; null marks a column that is summed over.

    The most detailed groups are totalled first, with a sketch of their persons. All subtotals
    merge those, so the report rows themselves are grouped once.
    """
    detailed = written(
        reports.groupBy(*CUBE_KEYS).agg(
            F.count("*").alias("n"), F.hll_sketch_agg("person_id", 14).alias("sketch"),
            stable_sum("risk_weighted", 9).alias("risk"), F.count("risk_weighted").alias("rated"),
        ),
        "risk-cube",
    )
    return detailed.cube(*CUBE_KEYS).agg(
        F.sum("n").alias("n"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("persons"),
        (F.round(F.sum("risk"), 9) / F.sum("rated")).alias("risk_avg"),
    )


def risk_report_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict band reports of all merchants in one table, with all subtotals.

    Merchants are taken from the transactions, so several spellings of a name multiply nothing.
    """
    docs = _docs(spark, data_dir)
    scored = score_risk(silver_risk(_risk(spark, data_dir), STRICT))
    persons = silver_persons(docs, STRICT).withColumn("report", band_of()).where("report IS NOT NULL")
    payers = persons.join(scored, persons["person_id"] == scored["client_id"]).select(
        F.col("person_id").alias("payer"), "report", "risk_weighted"
    )
    month = F.coalesce(F.date_format(day_from_text("txn_date"), "yyyy-MM"), F.lit("unknown"))
    spent = silver_transactions(docs, STRICT).where("amount > 500").withColumn("month", month)
    rows = spent.join(written(payers, "banded-payers"), F.col("person_id") == F.col("payer"))
    return risk_cube(rows).select(*CUBE_KEYS, "n", "persons", "risk_avg")


#: With exact numbers of persons, which the job estimates.
RISK_REPORT_CUBE_SQL = STRICT_SILVER_CTE.split("), wide AS")[0] + r"""), rows AS (
  SELECT CASE WHEN age BETWEEN 30 AND 39 AND salary BETWEEN 1000 AND 5000 THEN 1
              WHEN age BETWEEN 40 AND 49 AND salary BETWEEN 2500 AND 7000 THEN 2
              WHEN age BETWEEN 50 AND 60 AND salary BETWEEN 3500 AND 10000 THEN 3 END AS report,
         t.company_id, p.person_id, r.risk_weighted,
         coalesce(strftime(CASE WHEN regexp_full_match(txn_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(txn_date AS DATE)
           WHEN regexp_full_match(txn_date, '\d{2}/\d{2}/\d{4}') THEN CAST(try_strptime(txn_date, '%d/%m/%Y') AS DATE)
         END, '%Y-%m'), 'unknown') AS month
  FROM t JOIN p ON t.person_id = p.person_id JOIN r ON t.person_id = r.client_id WHERE amount > 500
)
SELECT report, company_id, month, count(*)::BIGINT AS n, count(DISTINCT person_id)::BIGINT AS persons,
       round(sum(risk_weighted), 9) / count(risk_weighted) AS risk_avg
FROM rows WHERE report IS NOT NULL GROUP BY CUBE (report, company_id, month)
"""

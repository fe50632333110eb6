"""Every job with a SQL statement of its result returns exactly those rows."""

from __future__ import annotations

import re

import pytest

from conftest import assert_same_rows
from lakeshelf.plans import banking, batches, grades, history, maintenance, payments, persons, segments, staff

CASES = [
    (banking.medallion_strict_reports, banking.MEDALLION_STRICT_REPORTS_SQL),
    (banking.relaxed_reports_csv, banking.RELAXED_REPORTS_CSV_SQL),
    (banking.report_band_summary, banking.REPORT_BAND_SUMMARY_SQL),
    (banking.orphan_transactions_audit, banking.ORPHAN_TRANSACTIONS_SQL),
    (banking.dimension_version_conflicts, banking.DIMENSION_VERSION_CONFLICTS_SQL),
    (banking.count_rows, banking.COUNT_ROWS_SQL),
    (banking.lift_nested_fields, banking.LIFT_NESTED_FIELDS_SQL),
    (banking.filter_required_present, banking.FILTER_REQUIRED_PRESENT_SQL),
    (banking.filter_equals, banking.FILTER_EQUALS_SQL),
    (banking.clean_complete_transactions, banking.CLEAN_COMPLETE_TRANSACTIONS_SQL),
    (banking.emit_complete_records, banking.EMIT_RECORDS_SQL),
    (banking.struct_udf_risk, banking.STRUCT_UDF_RISK_SQL),
    (banking.native_weighted_risk, banking.STRUCT_UDF_RISK_SQL),
    (banking.read_parquet_documents, banking.READ_PARQUET_SQL),
    (banking.read_object_store, banking.READ_OBJECT_STORE_SQL),
    (banking.read_overwritten_lake_table, banking.READ_LAKE_TABLE_SQL),
    (banking.silver_risk_load, banking.SILVER_RISK_LOAD_SQL),
    (banking.silver_documents_load, banking.SILVER_DOCUMENTS_LOAD_SQL),
    (banking.document_quarantine, banking.DOCUMENT_QUARANTINE_SQL),
    (banking.merchant_daily_summary, banking.MERCHANT_DAILY_SUMMARY_SQL),
    (banking.json_lines_parse, banking.JSON_LINES_PARSE_SQL),
    (persons.select_columns, persons.SELECT_COLUMNS_SQL),
    (persons.filter_ranges, persons.FILTER_RANGES_SQL),
    (persons.filter_all_conditions, persons.FILTER_ALL_CONDITIONS_SQL),
    (persons.filter_any_condition, persons.FILTER_ANY_CONDITION_SQL),
    (persons.sql_positional_params, persons.SQL_POSITIONAL_PARAMS_SQL),
    (persons.age_summary_export, persons.AGE_SUMMARY_EXPORT_SQL),
    (persons.pandas_round_trip, persons.PANDAS_ROUND_TRIP_SQL),
    (segments.person_features, segments.PREPARE_FEATURES_SQL),
    (staff.group_count_by_dept, staff.GROUP_COUNT_BY_DEPT_SQL),
    (staff.collect_names_by_dept, staff.COLLECT_NAMES_BY_DEPT_SQL),
    (staff.distinct_names_by_dept, staff.DISTINCT_NAMES_BY_DEPT_SQL),
    (staff.distinct_rows, staff.DISTINCT_ROWS_SQL),
    (staff.dedupe_by_key, staff.DEDUPE_BY_KEY_SQL),
    (staff.join_employee_department, staff.JOIN_EMPLOYEE_DEPARTMENT_SQL),
    (staff.derive_discount, staff.DERIVE_DISCOUNT_SQL),
    (staff.flag_high_discount, staff.FLAG_HIGH_DISCOUNT_SQL),
    (staff.department_salary_summary, staff.DEPARTMENT_SALARY_SUMMARY_SQL),
    (batches.join_txn_person, batches.JOIN_TXN_PERSON_SQL),
    (batches.join_aliased, batches.JOIN_ALIASED_SQL),
    (batches.join_left_txn_person, batches.JOIN_LEFT_TXN_PERSON_SQL),
    (batches.join_right_txn_person, batches.JOIN_RIGHT_TXN_PERSON_SQL),
    (batches.join_full_txn_person, batches.JOIN_FULL_TXN_PERSON_SQL),
    (batches.sql_over_views_job, batches.SQL_OVER_VIEWS_SQL),
    (batches.rename_columns, batches.RENAME_COLUMNS_SQL),
    (batches.merchant_day_grid, batches.MERCHANT_DAY_GRID_SQL),
    (batches.append_batches, batches.APPEND_BATCHES_SQL),
    (maintenance.daily_partition_load, maintenance.DAILY_PARTITION_LOAD_SQL),
    (maintenance.daily_partition_reload, maintenance.DAILY_PARTITION_RELOAD_SQL),
    (grades.grade_course_averages, grades.GRADE_COURSE_AVERAGES_SQL),
    (batches.merchant_day_zero_filled, batches.MERCHANT_DAY_ZERO_FILLED_SQL),
    (batches.redelivered_batch_files, batches.REDELIVERED_BATCH_FILES_SQL),
    (banking.late_document_lag, banking.LATE_DOCUMENT_LAG_SQL),
    (banking.merchant_name_variants, banking.MERCHANT_NAME_VARIANTS_SQL),
    (batches.late_batch_files, batches.LATE_BATCH_FILES_SQL),
    (batches.payer_concentration, batches.PAYER_CONCENTRATION_SQL),
    (banking.person_activity_recency, banking.PERSON_ACTIVITY_RECENCY_SQL),
    (banking.band_risk_by_merchant, banking.BAND_RISK_BY_MERCHANT_SQL),
    (history.person_history, history.PERSON_HISTORY_SQL),
    (history.transaction_payer_as_of, history.TRANSACTION_PAYER_AS_OF_SQL),
    (history.conformed_transactions, history.CONFORMED_TRANSACTIONS_SQL),
    (maintenance.staging_truncate_reload, maintenance.STAGING_TRUNCATE_RELOAD_SQL),
    (payments.unusual_payment_alerts, payments.UNUSUAL_PAYMENT_ALERTS_SQL),
    (payments.merchant_shared_customers, payments.MERCHANT_SHARED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


ODD_CASES = [c for c in CASES if c[0] not in (segments.person_features,)]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(persons.limit_rows, persons.LIMIT_ROWS_SQL), (staff.sort_rows, staff.SORT_ROWS_SQL)],
    ids=["limit_rows", "sort_rows"],
)
def test_ordered_jobs_keep_their_order(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, ordered=True)


@pytest.mark.parametrize("job", [staff.collect_names_by_dept, staff.distinct_names_by_dept])
def test_names_are_merged_before_a_department_meets(spark, tmp_path, job):
    """Made-up staff: a department with one name on most rows, null names and a null department."""
    rows = [("d", "Ana")] * 500 + [("d", "ana"), ("d", None), ("e", None), (None, "Bo"), (None, "Bo")]
    spark.createDataFrame(rows, "emp_dept_id string, name string").write.parquet(f"{tmp_path}/employees.parquet")
    found = job(spark, str(tmp_path))
    each = job is staff.collect_names_by_dept
    assert {r.emp_dept_id: r.names for r in found.collect()} == {
        "d": ["Ana"] * (500 if each else 1) + ["ana"], "e": [], None: ["Bo"] * (2 if each else 1),
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[emp_dept_id#\d+, name#\d+\]", plan)

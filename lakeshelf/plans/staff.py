"""Jobs over the staff list (``employees``) and the department list (``departments``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshelf.functions.expressions import whole_number
from lakeshelf.operators.hierarchy import team_totals
from lakeshelf.operators.relational import keep_first_by
from lakeshelf.sources.readers import read_table
from lakeshelf.workspace import written

EMPLOYEE_COLUMNS = "emp_id, name, superior_emp_id, year_joined, emp_dept_id, gender, salary"


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def group_count_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees per department id, counting the key itself (the null group counts 0)."""
    return _employees(spark, data_dir).groupBy("emp_dept_id").agg(F.count("emp_dept_id").alias("n"))


GROUP_COUNT_BY_DEPT_SQL = "SELECT emp_dept_id, count(emp_dept_id)::BIGINT AS n FROM employees GROUP BY emp_dept_id"


def collect_names_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names per department, duplicates kept, sorted by code point.

    Equal names are counted first, so a department's list is built from one entry per name.
    """
    counted = _employees(spark, data_dir).groupBy("emp_dept_id", "name").agg(F.count("*").cast("int").alias("n"))
    entry = F.when(F.col("name").isNotNull(), F.struct("name", "n"))
    names = counted.groupBy("emp_dept_id").agg(F.sort_array(F.collect_list(entry)).alias("names"))
    return names.withColumn("names", F.flatten(F.transform("names", lambda e: F.array_repeat(e["name"], e["n"]))))


COLLECT_NAMES_BY_DEPT_SQL = """
SELECT emp_dept_id, list_sort(list(name) FILTER (WHERE name IS NOT NULL)) AS names
FROM employees GROUP BY emp_dept_id
"""


def distinct_names_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct names per department, sorted by code point."""
    return _employees(spark, data_dir).select("emp_dept_id", "name").distinct().groupBy("emp_dept_id").agg(
        F.sort_array(F.collect_list("name")).alias("names")
    )


DISTINCT_NAMES_BY_DEPT_SQL = """
SELECT emp_dept_id, list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names
FROM employees GROUP BY emp_dept_id
"""


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staff row once; nulls compare equal."""
    return _employees(spark, data_dir).distinct()


DISTINCT_ROWS_SQL = f"SELECT DISTINCT {EMPLOYEE_COLUMNS} FROM employees"


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One employee per department: the one with the smallest ``emp_id``."""
    kept = keep_first_by(_employees(spark, data_dir), ["emp_dept_id"], "emp_id")
    return kept.select("emp_dept_id", "emp_id", "name", "superior_emp_id", "year_joined", "gender", "salary")


DEDUPE_BY_KEY_SQL = """
SELECT emp_dept_id, emp_id, name, superior_emp_id, year_joined, gender, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_dept_id ORDER BY emp_id) AS rn FROM employees
) x WHERE rn = 1
"""


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total salary per department in ascending order of the total, nulls first."""
    totals = _employees(spark, data_dir).groupBy("emp_dept_id").agg(F.sum("salary").alias("salary_sum"))
    return totals.orderBy(F.col("salary_sum").asc_nulls_first(), F.col("emp_dept_id").asc_nulls_first())


SORT_ROWS_SQL = """
SELECT emp_dept_id, sum(salary)::BIGINT AS salary_sum FROM employees GROUP BY emp_dept_id
ORDER BY salary_sum NULLS FIRST, emp_dept_id NULLS FIRST
"""


def join_employee_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department; a text id that is not a whole number matches nothing.

    Spark broadcasts the department list while its files are small.
    """
    e = _employees(spark, data_dir)
    d = _departments(spark, data_dir)
    return e.join(d, whole_number(e["emp_dept_id"]) == d["dept_id"], "inner").select(
        *[e[c] for c in e.columns], d["dept_name"], d["dept_id"]
    )


JOIN_EMPLOYEE_DEPARTMENT_SQL = f"""
SELECT e.emp_id, e.name, e.superior_emp_id, e.year_joined, e.emp_dept_id, e.gender, e.salary,
       d.dept_name, d.dept_id
FROM employees e JOIN departments d ON try_cast(e.emp_dept_id AS BIGINT) = d.dept_id
"""


def derive_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with ``discount = salary * 0.18``."""
    return _employees(spark, data_dir).withColumn("discount", F.col("salary") * F.lit(0.18))


DERIVE_DISCOUNT_SQL = f"SELECT {EMPLOYEE_COLUMNS}, salary * 0.18::DOUBLE AS discount FROM employees"


def flag_high_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their discount and a flag that is true only when it exceeds 600."""
    discount = F.col("salary") * F.lit(0.18)
    return _employees(spark, data_dir).select(
        "emp_id",
        "name",
        "salary",
        discount.alias("discount"),
        F.when(discount > 600, True).otherwise(False).alias("high_discount"),
    )


FLAG_HIGH_DISCOUNT_SQL = """
SELECT emp_id, name, salary, salary * 0.18::DOUBLE AS discount,
       coalesce(salary * 0.18::DOUBLE > 600, false) AS high_discount
FROM employees
"""


def department_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: staff count and salary statistics, empty departments included.

    Staff rows are de-duplicated and aggregated per department id before meeting the
    department list, so the join sees one row per department on each side.
    """
    staff = _employees(spark, data_dir).distinct().withColumn("_dept", whole_number("emp_dept_id"))
    per_dept = staff.filter(F.col("_dept").isNotNull()).groupBy("_dept").agg(
        F.count(F.lit(1)).alias("employees"),
        F.sum("salary").alias("salary_sum"),
        F.avg("salary").alias("salary_avg"),
        F.max("salary").alias("salary_max"),
    )
    d = _departments(spark, data_dir)
    return d.join(per_dept, d["dept_id"] == per_dept["_dept"], "left").select(
        "dept_id",
        "dept_name",
        F.coalesce("employees", F.lit(0)).cast("bigint").alias("employees"),
        "salary_sum",
        "salary_avg",
        "salary_max",
    )


DEPARTMENT_SALARY_SUMMARY_SQL = f"""
WITH e AS (SELECT DISTINCT {EMPLOYEE_COLUMNS} FROM employees)
SELECT d.dept_id, d.dept_name, count(e.emp_id)::BIGINT AS employees,
       sum(e.salary)::BIGINT AS salary_sum, avg(e.salary) AS salary_avg, max(e.salary) AS salary_max
FROM departments d LEFT JOIN e ON try_cast(e.emp_dept_id AS BIGINT) = d.dept_id
GROUP BY d.dept_id, d.dept_name
"""


def team_payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee's level in the hierarchy, and the size and payroll of the team below."""
    staff = written(read_table(spark, data_dir, "employees").distinct(), "staff")
    totals = team_totals(staff.select(F.col("emp_id").alias("id"), F.col("superior_emp_id").alias("superior"), "salary"))
    return staff.join(totals, F.col("emp_id") == F.col("id")).select(
        "emp_id", "name", "level", "direct_reports", "team_size", "team_salary"
    )

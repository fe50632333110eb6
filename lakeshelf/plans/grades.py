"""Course-grade batches: reading both file forms and consolidating averages per course.

Two forms of grade file exist: ``notasNNN.csv`` (quoted text, a course name and teacher)
and ``nN.csv`` (a course code, a day-first exam date and an e-mail). Copies named
``<name> - Copy.csv`` duplicate an original and are ignored when consolidating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshelf.sources import schemas
from lakeshelf.sources.readers import read_table

COPY_SUFFIX = r" - Copy\.csv$"


def read_grade_batches(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    *,
    date_format: str | None = None,
    file_glob: str = "*.csv",
) -> DataFrame:
    """Grade batches stored one folder per source file (``file_name=<name>/...csv``).

    Only data files matching ``file_glob`` are read; marker and checksum files are skipped, as are
    blank lines. ``file_name`` is the source file name recorded in the folder layout.
    Quoted text is returned without its quotes; zero-padded grades read as integers.
    """
    full = T.StructType(schema.fields + [T.StructField("file_name", T.StringType())])
    reader = (
        spark.read.schema(full)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("pathGlobFilter", file_glob)
        .option("mode", "PERMISSIVE")
    )
    if date_format:
        reader = reader.option("dateFormat", date_format)
    df = reader.csv(folder)
    return df.select("file_name", *schema.fieldNames())


def read_quoted_grades(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """``notas`` grade batches: quoted text, zero-padded grades."""
    return read_grade_batches(spark, folder, schemas.QUOTED_GRADES, file_glob=file_glob)


def read_dayfirst_grades(spark: SparkSession, folder: str, file_glob: str = "*.csv") -> DataFrame:
    """``nN`` grade batches: day-first exam dates and trailing blank lines."""
    return read_grade_batches(
        spark, folder, schemas.DATED_GRADES, date_format="dd/MM/yyyy", file_glob=file_glob
    )


def without_copies(grades: DataFrame) -> DataFrame:
    """Drop rows of files that are a ``… - Copy.csv`` of another file present."""
    names = grades.select(F.col("file_name").alias("_original")).distinct()
    copies = (
        grades.select("file_name")
        .distinct()
        .filter(F.col("file_name").rlike(COPY_SUFFIX))
        .withColumn("_original", F.regexp_replace("file_name", COPY_SUFFIX, ".csv"))
        .join(names, "_original", "left_semi")
        .select(F.col("file_name").alias("_copy"))
    )
    return grades.join(copies, grades["file_name"] == copies["_copy"], "left_anti")


def course_averages(grades: DataFrame) -> DataFrame:
    """Per course key: distinct students, graded rows and mean grade."""
    base = F.regexp_extract("file_name", r"([^/]*)$", 1)
    key = F.when(base.startswith("notas"), F.col("course")).otherwise(
        F.concat(F.lit("code "), F.col("course_code").cast("string"))
    )
    g = F.col("grade").try_cast("int")
    return (
        without_copies(grades)
        .withColumn("course_key", key)
        .withColumn("_grade", g)
        .groupBy("course_key")
        .agg(
            F.countDistinct("student_id").alias("students"),
            F.count("_grade").alias("graded"),
            F.avg("_grade").alias("grade_avg"),
        )
    )


def grade_course_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both grade-file forms consolidated, duplicated copies ignored, averaged per course."""
    return course_averages(read_table(spark, data_dir, "grade_files"))


GRADE_COURSE_AVERAGES_SQL = r"""
WITH names AS (SELECT DISTINCT file_name FROM grade_files),
copies AS (
  SELECT file_name FROM names
  WHERE regexp_matches(file_name, ' - Copy\.csv$')
    AND regexp_replace(file_name, ' - Copy\.csv$', '.csv') IN (SELECT file_name FROM names)
), g AS (
  SELECT *,
    CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'notas%' THEN course
         ELSE 'code ' || CAST(course_code AS VARCHAR) END AS course_key,
    try_cast(grade AS INTEGER) AS g
  FROM grade_files WHERE file_name NOT IN (SELECT file_name FROM copies)
)
SELECT course_key, count(DISTINCT student_id)::BIGINT AS students, count(g)::BIGINT AS graded,
       avg(g) AS grade_avg
FROM g GROUP BY course_key
"""

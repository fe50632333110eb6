"""Declared schemas of the banking inputs.

Reading under a declared schema skips the inference pass over the data and binds text
columns by position (CSV) or by exact, case-sensitive name (JSON, XML).
"""

from pyspark.sql import types as T

PERSON_STRUCT = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("person_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
    ]
)
COMPANY_STRUCT = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
    ]
)
TXN_STRUCT = T.StructType(
    [
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_date", T.StringType()),
    ]
)

# One nested transaction document: payer, merchant and transaction.
DOCUMENT = T.StructType(
    [
        T.StructField("person", PERSON_STRUCT),
        T.StructField("company", COMPANY_STRUCT),
        T.StructField("txn", TXN_STRUCT),
    ]
)
# A document together with the bronze file it arrived in.
LANDED_DOCUMENT = T.StructType(DOCUMENT.fields + [T.StructField("source_file", T.StringType())])

# The person file.
PERSON = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("joined_on", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("salary", T.DoubleType()),
        T.StructField("employer_id", T.StringType()),
    ]
)
# The person file with the joining date typed as a date.
PERSON_DATED = T.StructType(
    [f if f.name != "joined_on" else T.StructField("joined_on", T.DateType()) for f in PERSON.fields]
)
# The short person form: id, name, age and salary.
PERSON_SHORT = T.StructType([PERSON["person_id"], PERSON["name"], PERSON["age"], PERSON["salary"]])

# The credit-bureau risk file.
RISK = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("score_1", T.DoubleType()),
        T.StructField("score_2", T.DoubleType()),
        T.StructField("score_3", T.DoubleType()),
    ]
)

# A flat daily transaction batch file; the day is the partition value.
BATCH = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
    ]
)
DATED_BATCH = T.StructType(BATCH.fields + [T.StructField("batch_day", T.StringType())])
# A batch row as it arrives: with its file and arrival time.
ARRIVED_BATCH = T.StructType(
    DATED_BATCH.fields
    + [
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COMPANY = T.StructType(
    [
        T.StructField("company_id", T.StringType()),
        T.StructField("company_name", T.StringType()),
    ]
)

# Course-grade files with quoted text ("notas" form).
QUOTED_GRADES = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("course", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("teacher_name", T.StringType()),
    ]
)
# Course-grade files with day-first exam dates.
DATED_GRADES = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("course_code", T.IntegerType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("grade", T.IntegerType()),
        T.StructField("exam_date", T.DateType()),
        T.StructField("email", T.StringType()),
    ]
)

# A silver transaction: the fact of one document.
SILVER_TRANSACTION = T.StructType(
    [
        T.StructField("person_id", T.StringType()),
        T.StructField("company_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("txn_date", T.StringType()),
    ]
)

"""Streaming ingest jobs built on Structured Streaming's exactly-once file source and sink.

The file source records every file it has taken in its checkpoint, so a restarted query
never reads a file twice; the file sink commits each micro-batch atomically through its
metadata log, so readers never see a half-written batch. Together they give the
"each file once, never half-applied" guarantee without any bookkeeping of our own.
Queries run with the *available-now* trigger: they consume everything that has arrived
and stop, and resume from the checkpoint when started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshelf.operators.modeling import extract_fact, lift_nested
from lakeshelf.operators.quality import STRICT, RuleSet
from lakeshelf.sources import schemas
from lakeshelf.workspace import path_exists

BATCH_OUTPUT = ("person_id", "company_id", "amount", "file_name", "batch_day")


def _source(
    spark: SparkSession, landing: str, schema: StructType, fmt: str, files_per_trigger: int | None
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing)


def _run(writer) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def _not_yet_loaded(rows: DataFrame, record: str, batch_id: int) -> DataFrame:
    """A micro-batch's rows, each once, without files that an earlier micro-batch loaded.

    ``record`` holds the names of loaded files by micro-batch; names of this and later ones
    are ignored, so a replayed micro-batch sees what it saw the first time.
    """
    rows = rows.dropDuplicates()
    if not batch_id:
        return rows
    loaded = rows.sparkSession.read.schema("file_name string, batch_id bigint").parquet(record)
    earlier = loaded.filter(F.col("batch_id") < batch_id).select("file_name")
    return rows.join(earlier, "file_name", "left_anti")


def _record_files(rows: DataFrame, record: str, batch_id: int) -> None:
    rows.select("file_name").distinct().write.mode("overwrite").parquet(f"{record}/batch_id={batch_id}")


def stream_batches_to_days(
    spark: SparkSession, landing: str, table: str, checkpoint: str, fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append arriving batch files to a ``batch_day``-partitioned Parquet table.

    A file counts once, however late it or a second delivery of it arrives: the names of
    loaded files are recorded next to the checkpoint. Each micro-batch has its own partition
    below the day, which a replay replaces. Returns the table after everything has arrived.
    """
    record = f"{checkpoint}-files"

    def load(rows: DataFrame, batch_id: int) -> None:
        new = _not_yet_loaded(rows, record, batch_id).select(*BATCH_OUTPUT)
        (
            new.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_day", "batch_id")
            .parquet(table)
        )
        _record_files(rows, record, batch_id)

    source = _source(spark, landing, schemas.ARRIVED_BATCH, fmt, files_per_trigger)
    _run(source.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))
    # Read with the declared types: partition inference would turn the day folders into dates.
    stored = StructType([schemas.ARRIVED_BATCH[c] for c in BATCH_OUTPUT])
    return spark.read.schema(stored.add("batch_id", "long")).parquet(table).select(*BATCH_OUTPUT)


_TOTALS = "company_id string, batch_day string, n bigint, amount_sum double, batch_id bigint"


def stream_merchant_day_totals(
    spark: SparkSession, landing: str, totals: str, checkpoint: str, fmt: str = "parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Running per-merchant, per-day count and total of valid batch rows.

    Each micro-batch adds its new files' rows to the totals before it and writes the result as
    the next version, one row per merchant and day, so a late file updates its own day and a
    reader needs the last version alone. A replay rewrites its own version.
    """
    record = f"{checkpoint}-files"

    def add(rows: DataFrame, batch_id: int) -> None:
        new = _not_yet_loaded(rows, record, batch_id)
        valid = new.filter(F.col("company_id").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
        changed = valid.groupBy("company_id", "batch_day").agg(
            F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum")
        )
        if batch_id:
            changed = changed.unionByName(_version(spark, totals, batch_id - 1))
        merged = changed.groupBy("company_id", "batch_day").agg(
            F.sum("n").alias("n"), F.sum("amount_sum").alias("amount_sum")
        )
        merged.write.mode("overwrite").parquet(f"{totals}/batch_id={batch_id}")
        _record_files(rows, record, batch_id)

    source = _source(spark, landing, schemas.ARRIVED_BATCH, fmt, files_per_trigger)
    _run(source.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint))
    return current_totals(spark, totals)


def _version(spark: SparkSession, totals: str, batch_id: int) -> DataFrame:
    stored = spark.read.schema(_TOTALS).parquet(totals)
    return stored.filter(F.col("batch_id") == batch_id).drop("batch_id")


def current_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The last version of the totals per merchant and day."""
    last = spark.read.schema(_TOTALS).parquet(totals).agg(F.max("batch_id")).head()[0]
    # Rounded like stable_sum: the running sum's last bits depend on arrival order.
    return _version(spark, totals, last).withColumn("amount_sum", F.round("amount_sum", 6))


def stream_documents_to_silver(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    rules: RuleSet = STRICT.transaction,
    fmt: str = "json",
    files_per_trigger: int | None = None,
    quarantine: bool = True,
) -> DataFrame:
    """Append arriving documents to a checked-transactions table, partitioned by status.

    Rows passing ``rules`` land under ``status=passed`` (the silver transactions); with
    ``quarantine``, failing rows land under ``status=quarantined`` with the first rule
    they break. One query reads each landed file once and commits both outcomes of a
    micro-batch together. Returns the silver rows committed so far.
    """
    docs = _source(spark, landing, schemas.LANDED_DOCUMENT, fmt, files_per_trigger)
    tagged = extract_fact(docs, keep=("source_file",)).withColumn("reason", rules.first_failure())
    tagged = tagged.withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    )
    if not quarantine:
        tagged = tagged.filter(F.col("status") == "passed")
    _run(
        tagged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .partitionBy("status")
        .outputMode("append")
    )
    return read_checked(spark, table, "passed").drop("reason")


CHECKED_TRANSACTIONS = StructType(
    [
        schemas.PERSON_STRUCT["person_id"],
        schemas.COMPANY_STRUCT["company_id"],
        schemas.TXN_STRUCT["amount"],
        schemas.TXN_STRUCT["txn_date"],
        schemas.LANDED_DOCUMENT["source_file"],
        StructField("reason", StringType()),
        StructField("status", StringType()),
    ]
)


def read_checked(spark: SparkSession, table: str, status: str) -> DataFrame:
    """Committed rows of one status from a checked-transactions table.

    The table root is read (so only batches the sink committed are seen) and pruned to
    the status partition.
    """
    rows = spark.read.schema(CHECKED_TRANSACTIONS).parquet(table).filter(F.col("status") == status)
    return rows.select("person_id", "company_id", "amount", "txn_date", "source_file", "reason")


class PendingPayers:
    """Transactions that wait in a pending table until their payer arrives.

    Two streams feed the folder ``root``: batch files and documents. A transaction whose payer is
    known is released at once, and pending otherwise. Documents bring new payers, and each releases
    what waits for it. A payer is new only once, so nothing is released twice. The pending and the
    released transactions are the two partitions ``state`` of one table, so an arriving batch meets
    the payers once and is written once. Every micro-batch writes a folder of its own and marks its
    end; one that is replayed after that is passed over, one that broke off before replaces what it
    wrote. The streams run one after the other, in any order.
    """

    PAYER = "payer_id string, person_name string, age int, salary double, batch_id bigint"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        transaction = ("person_id", "company_id", "amount", "batch_day", "file_name")
        self.released_columns = (*transaction, "person_name", "age", "salary")
        fields = [schemas.ARRIVED_BATCH[c] for c in transaction]
        fields += [schemas.PERSON_STRUCT[c] for c in self.released_columns[5:]]
        self.stored = StructType([*fields, StructField("state", StringType())])

    def _read(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty: joins with it fall away
        return self.spark.read.schema(schema).parquet(path)

    def _once(self, stream: str, load):
        """``load`` for each micro-batch that has not been marked as done."""

        def run(rows: DataFrame, batch_id: int) -> None:
            done = f"{self.root}/done/{stream}-{batch_id}"
            if not path_exists(self.spark, done):
                load(rows, batch_id)
                self.spark.range(1).write.parquet(done)

        return run

    def _transactions(self, state: str) -> DataFrame:
        return self._read("transactions", self.stored).where(F.col("state") == state)

    def _store(self, rows: DataFrame, payers: DataFrame, batch: str, how: str) -> None:
        """Write ``rows`` with their payers; ``how`` they are joined decides about rows without one."""
        met = rows.join(payers, F.col("person_id") == F.col("payer_id"), how)
        state = F.when(F.col("payer_id").isNull(), "pending").otherwise("released").alias("state")
        writer = met.select(*self.released_columns, state).write.mode("overwrite").partitionBy("state")
        writer.option("partitionOverwriteMode", "static").parquet(f"{self.root}/transactions/batch={batch}")

    def add_transactions(self, landing: str, files_per_trigger: int | None = None) -> None:
        """Take the batch files that arrived in ``landing``; a redelivered file counts once."""
        record = f"{self.root}/files"

        def load(rows: DataFrame, batch_id: int) -> None:
            new = _not_yet_loaded(rows, record, batch_id).select(*BATCH_OUTPUT)
            payers = self._read("payers", self.PAYER)
            self._store(STRICT.transaction.apply(new), payers, f"transactions-{batch_id}", "left")
            _record_files(rows, record, batch_id)

        source = _source(self.spark, landing, schemas.ARRIVED_BATCH, "parquet", files_per_trigger)
        sink = source.writeStream.foreachBatch(self._once("transactions", load))
        _run(sink.option("checkpointLocation", f"{self.root}/checkpoint-transactions"))

    def add_documents(self, landing: str, files_per_trigger: int | None = None) -> None:
        """Take the documents that arrived in ``landing`` and release what waits for their payers."""

        def load(rows: DataFrame, batch_id: int) -> None:
            persons = STRICT.person.apply(lift_nested(rows, keep=())).groupBy(F.col("person_id").alias("payer_id"))
            persons = persons.agg(F.min(F.struct("person_name", "age", "salary")).alias("known"))
            before = self._read("payers", self.PAYER).where(F.col("batch_id") < batch_id)
            new = persons.select("payer_id", "known.*").join(before, "payer_id", "left_anti")
            path = f"{self.root}/payers/batch_id={batch_id}"
            new.write.mode("overwrite").parquet(path)
            arrived = self.spark.read.schema(new.schema).parquet(path)
            pending = self._transactions("pending").select(*BATCH_OUTPUT)
            self._store(pending, arrived, f"payers-{batch_id}", "inner")

        source = _source(self.spark, landing, schemas.LANDED_DOCUMENT, "json", files_per_trigger)
        sink = source.writeStream.foreachBatch(self._once("payers", load))
        _run(sink.option("checkpointLocation", f"{self.root}/checkpoint-payers"))

    def released(self) -> DataFrame:
        """Every released transaction with its payer."""
        return self._transactions("released").select(*self.released_columns)

    def waiting(self) -> DataFrame:
        """The transactions whose payer has not arrived."""
        pending = self._transactions("pending").select(*BATCH_OUTPUT)
        return pending.join(self._read("payers", self.PAYER), F.col("person_id") == F.col("payer_id"), "left_anti")

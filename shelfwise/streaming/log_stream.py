"""Structured Streaming jobs over the transaction log and payments.

Sources are folders (or single files) of Parquet read with the declared
schema.  Every job keeps its progress and state in a checkpoint folder, so a
stopped job resumes where it left off without losing or double counting
rows, and writes through ``foreachBatch`` into folders keyed by batch id (or
replaced whole for running totals), so a replayed batch overwrites its own
earlier output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType

from shelfwise.functions.columns import accept_repeated_keys, json_is_valid, label, tidy_label, utc_date
from shelfwise.model import TRANSACTION_TYPES, spec


def read_stream(spark: SparkSession, table: str, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream, with the declared schema."""
    r = spark.readStream.schema(spec(table).struct())
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def _start(df: DataFrame, checkpoint: str, batch_fn, mode: str, available_now: bool) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(batch_fn)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


# --- running counts per day and type -----------------------------------------------------

def log_activity_counts(stream: DataFrame) -> DataFrame:
    """Distinct transactions per UTC day and tidied type, as a streaming
    aggregate.  Replays are dropped by ``log_id`` however late they arrive, so
    the state keeps every id seen, on disk with the RocksDB state store."""
    return (
        stream.filter(F.col("transaction_date").isNotNull())
        .dropDuplicates(["log_id"])
        .groupBy(utc_date("transaction_date").alias("day"), tidy_label("transaction_type").alias("transaction_type"))
        .agg(F.count(F.lit(1)).alias("transactions"))
    )


def start_log_activity(stream: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep ``result_path`` equal to the running counts (complete mode: each
    batch replaces the folder with the full, current table)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    return _start(log_activity_counts(stream), checkpoint, write, "complete", available_now)


# --- running payment totals per fine ---------------------------------------------------------

def payment_totals(payments: DataFrame) -> DataFrame:
    """Paid cents, number of payments and latest receipt per referenced fine."""
    return payments.filter(F.col("fine_id").isNotNull()).groupBy("fine_id").agg(
        F.sum("amount_cents").cast("bigint").alias("paid_cents"),
        F.count(F.lit(1)).alias("payments"),
        F.max("received_at").alias("last_received_at"))


def start_payment_totals(stream: DataFrame, result_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Write the totals of each batch's payments under ``result_path``, keyed by
    batch id; :func:`read_payment_totals` adds them up."""
    def write(batch: DataFrame, batch_id: int) -> None:
        payment_totals(batch).write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    return _start(stream, checkpoint, write, "append", available_now)


def read_payment_totals(spark: SparkSession, result_path: str) -> DataFrame:
    """The running totals over all batches so far."""
    parts = spark.read.schema("fine_id long, paid_cents long, payments long, last_received_at timestamp").parquet(result_path)
    return parts.groupBy("fine_id").agg(F.sum("paid_cents").alias("paid_cents"), F.sum("payments").alias("payments"),
                                        F.max("last_received_at").alias("last_received_at"))


# --- validated ingestion ---------------------------------------------------------------------

def ingest_outcome(df: DataFrame) -> DataFrame:
    """Adds ``outcome``, ``reasons`` and the accepted label spelling."""
    accept_repeated_keys(df.sparkSession)
    bad_type = F.col("transaction_type").isNull() | ~label("transaction_type").isin(list(TRANSACTION_TYPES))
    bad_json = F.coalesce(~json_is_valid("details"), F.lit(False))
    reasons = F.filter(F.array(F.when(bad_type, F.lit("enum:transaction_type")),
                               F.when(bad_json, F.lit("json:details"))), lambda x: x.isNotNull())
    return (
        df.withColumn("reasons", reasons)
        .withColumn("outcome", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("quarantined")))
        .withColumn("transaction_type", F.when(F.col("outcome") == "accepted", label("transaction_type"))
                    .otherwise(F.col("transaction_type")))
    )


def start_ingest(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Validate the log stream, drop replays by ``log_id`` and write each batch
    once, under its batch id: accepted rows in ``outcome=accepted``, the rest in
    ``outcome=quarantined`` with their ``reasons``."""
    cols = spec("transaction_log").column_names

    def write(batch: DataFrame, batch_id: int) -> None:
        ingest_outcome(batch).select(*cols, "reasons", "outcome").write.mode("overwrite").partitionBy("outcome").parquet(
            f"{out_path}/batch_id={batch_id}")

    return _start(stream.dropDuplicates(["log_id"]), checkpoint, write, "append", available_now)


def read_ingested(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows ingested so far, with ``reasons`` and ``outcome``."""
    schema = spec("transaction_log").struct().add("reasons", ArrayType(StringType())).add("outcome", "string")
    return spark.read.schema(schema).parquet(out_path)


# Reference SQL (DuckDB dialect): what ingestion converges to over the table.
INGEST_TRANSACTION_STREAM_SQL = """
WITH d AS (SELECT DISTINCT * FROM transaction_log),
j AS (SELECT log_id, transaction_type,
             transaction_type IS NULL
             OR lower(rtrim(transaction_type)) NOT IN ('loan', 'return', 'renewal', 'reservation', 'fine_payment')
             OR (details IS NOT NULL AND NOT coalesce(json_valid(details), false)) AS bad
      FROM d)
SELECT log_id, CASE WHEN bad THEN 'quarantined' ELSE 'accepted' END AS outcome,
       CASE WHEN bad THEN transaction_type ELSE lower(rtrim(transaction_type)) END AS transaction_type
FROM j
"""

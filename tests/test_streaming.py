"""Streams stopped and restarted end where one uninterrupted run ends."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from conftest import rows
from shelfwise.operators import lookups
from shelfwise.plans import runs
from shelfwise.sources.tables import read_table
from shelfwise.streaming import log_stream


def _split(spark, sf001, table, parts, folder):
    """Write the table as ``parts`` files of consecutive rows, in arrival
    order, into ``folder``."""
    raw = read_table(spark, sf001, table).coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    n = raw.count()
    df = raw.withColumn("_part", (F.col("_i") * parts / n).cast("int")).drop("_i")
    for i in range(parts):
        df.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/p{i:02d}")
    return folder


def _run_in_two_legs(start, spark, src_folder, table, out, ckpt):
    first = start(log_stream.read_stream(spark, table, f"{src_folder}/p0[0-1]", 1), out, ckpt)
    first.awaitTermination()
    second = start(log_stream.read_stream(spark, table, f"{src_folder}/p*", 1), out, ckpt)
    second.awaitTermination()


def test_log_activity_survives_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _split(spark, sf001, "transaction_log", 4, f"{scratch}/src")
    _run_in_two_legs(log_stream.start_log_activity, spark, src, "transaction_log", f"{scratch}/out", f"{scratch}/ck")
    got = rows(spark.read.parquet(f"{scratch}/out"))
    log = read_table(spark, sf001, "transaction_log").filter(F.col("transaction_date").isNotNull())
    want = rows(lookups.log_activity(log, dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)))
    assert got == want


def test_payment_totals_survive_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _split(spark, sf001, "payments", 3, f"{scratch}/src")
    _run_in_two_legs(log_stream.start_payment_totals, spark, src, "payments", f"{scratch}/out", f"{scratch}/ck")
    got = rows(log_stream.read_payment_totals(spark, f"{scratch}/out"))
    want = rows(log_stream.payment_totals(read_table(spark, sf001, "payments")))
    assert got == want


def test_ingest_keeps_one_row_per_log_id_across_restarts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = _split(spark, sf001, "transaction_log", 4, f"{scratch}/src")
    _run_in_two_legs(log_stream.start_ingest, spark, src, "transaction_log", f"{scratch}/out", f"{scratch}/ck")
    done = log_stream.read_ingested(spark, f"{scratch}/out")
    acc, held = done.filter("outcome = 'accepted'"), done.filter("outcome = 'quarantined'")
    n_distinct = read_table(spark, sf001, "transaction_log").select("log_id").distinct().count()
    ids = acc.select("log_id").unionAll(held.select("log_id"))
    assert ids.count() == n_distinct == ids.distinct().count()
    assert set(r[0] for r in acc.select("transaction_type").distinct().collect()) <= {
        "loan", "return", "renewal", "reservation", "fine_payment"}
    assert os.path.isdir(f"{scratch}/ck")


def test_log_counts_do_not_depend_on_batches(spark, data_root):
    """A log far out of time order, read at once and in four batches."""
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd = os.path.join(data_root, "odd")
    src = _split(spark, odd, "transaction_log", 4, f"{scratch}/src")
    stream = log_stream.read_stream(spark, "transaction_log", f"{src}/p*", 1)
    log_stream.start_log_activity(stream, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    log = read_table(spark, odd, "transaction_log").filter(F.col("transaction_date").isNotNull())
    want = lookups.log_activity(log, dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1))
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(want)


def test_replaced_payments_are_read_anew(spark, sf001):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    payments = read_table(spark, sf001, "payments")
    for times in (1, 2):
        table = payments if times == 1 else payments.unionAll(payments)
        table.coalesce(1).write.mode("overwrite").parquet(f"{folder}/payments.parquet")
        for _ in range(2):  # the second run finds nothing new
            got = runs.stream_payment_totals(spark, folder)
            assert rows(got) == rows(log_stream.payment_totals(table))

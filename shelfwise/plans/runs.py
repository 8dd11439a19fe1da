"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet file per table
(``members.parquet``, ``loans.parquet``, ...).  Each job reads the tables it
needs with their declared schemas and calls the matching operator with the
library's standard parameters; the parameters can be overridden by keyword.
Jobs that write (publishing, nightly close, deletes, ingestion) put their
output under :func:`shelfwise.session.output_dir`.
"""

from __future__ import annotations

import datetime as dt
import secrets
import zlib
from decimal import Decimal

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import label_is
from shelfwise.operators import (approx, checks, circulation, hierarchy, hold_forecast, lending, lookups, reports, settlement,
                                 similarity, writes)
from shelfwise.plans import loading, maintenance, migration
from shelfwise.session import checkpoint_dir, output_dir
from shelfwise.sources import sinks
from shelfwise.sources.tables import Tables, table_path
from shelfwise.streaming import log_stream

AS_OF = dt.date(2025, 1, 1)
DAILY_RATE = Decimal("0.25")


# --- reports -----------------------------------------------------------------

def available_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.available_books(t["books"], t["book_authors"], t["authors"], t["categories"])


def overdue_books(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.overdue_books(t["loans"], t["members"], t["books"], as_of)


def member_loan_status(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.member_loan_status(t["members"], t["loans"], t["fines"], as_of)


def member_loan_totals(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.member_loan_totals(t["members"], t["loans"], t["fines"], as_of)


def member_statement(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.member_statement(t["members"], t["loans"], t["reservations"], t["fines"],
                                    t["payments"], as_of)


# --- integrity checks ----------------------------------------------------------

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_not_null(Tables(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_primary_keys(Tables(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_unique(Tables(spark, tables_dir))


def check_unique_collated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_unique_collated(Tables(spark, tables_dir))


def check_unique_expression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_unique_expression(Tables(spark, tables_dir)["reservations"])


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_foreign_keys(Tables(spark, tables_dir))


def check_predicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_predicates(Tables(spark, tables_dir))


def check_enums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_enums(Tables(spark, tables_dir))


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_lengths(Tables(spark, tables_dir))


def check_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.all_json(Tables(spark, tables_dir))


def integrity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All violations, written to ``<output>/integrity_violations`` and read back."""
    out = f"{output_dir(spark)}/integrity_violations"
    sinks.write_folder(checks.integrity_violations(Tables(spark, tables_dir)), out)
    return spark.read.parquet(out)


def audit_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.audit_catalog(Tables(spark, tables_dir))


# --- lookups and activity ------------------------------------------------------

def open_loans_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.open_loans(Tables(spark, tables_dir)["loans"], "member_id")


def open_loans_per_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.open_loans(Tables(spark, tables_dir)["loans"], "copy_id")


def copies_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.copies_by_status(Tables(spark, tables_dir)["copies"])


def title_match(spark: SparkSession, tables_dir: str, text: str = "the silent") -> DataFrame:
    return lookups.title_match(Tables(spark, tables_dir)["books"], text)


def loans_due(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 12, 20),
              end: dt.date = dt.date(2025, 1, 10)) -> DataFrame:
    return lookups.loans_due(Tables(spark, tables_dir)["loans"], start, end)


def loan_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.loan_volume(Tables(spark, tables_dir)["loans"], "month")


def reservation_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.reservation_demand(t["reservations"], t["books"])


def log_activity(spark: SparkSession, tables_dir: str,
                 start: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc),
                 end: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    return lookups.log_activity(Tables(spark, tables_dir)["transaction_log"], start, end)


def member_history(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return lookups.member_history(Tables(spark, tables_dir)["transaction_log"], n)


def member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.member_activity(t["loans"], t["reservations"], t["fines"])


def staff_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.staff_workload(Tables(spark, tables_dir)["transaction_log"])


def top_borrowed_books(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return lookups.top_borrowed_books(Tables(spark, tables_dir)["loans"], k)


def author_loan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.author_loan_counts(t["loans"], t["book_authors"], t["authors"])


def unapplied_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.unapplied_payments(t["payments"], t["fines"])


def category_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lookups.category_contents(t["categories"], t["books"])


def log_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.log_payload(Tables(spark, tables_dir)["transaction_log"])


def loan_renewal_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.loan_renewal_patterns(Tables(spark, tables_dir)["transaction_log"])


def peak_copies_out(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    t = Tables(spark, tables_dir)
    return circulation.peak_copies_out(t["books"], t["loans"], as_of)


def also_borrowed(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return circulation.also_borrowed(Tables(spark, tables_dir)["loans"], k)


def annual_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return circulation.annual_statistics(t["loans"], t["members"], t["books"], t["categories"])


def reconcile_loans_with_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return circulation.reconcile_loans_with_log(t["loans"], t["transaction_log"])


# --- lending operations ----------------------------------------------------------

def mark_overdue(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return lending.mark_overdue(Tables(spark, tables_dir)["loans"], as_of).select("loan_id", "status")


def expire_reservations(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return lending.expire_reservations(Tables(spark, tables_dir)["reservations"], as_of).select(
        "reservation_id", "status")


def assess_fines(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                 daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lending.assess_fines(t["loans"], t["fines"], as_of, daily_rate)


def fine_aging(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return lending.fine_aging(Tables(spark, tables_dir)["fines"], as_of)


def fine_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lending.fine_balances(t["fines"], t["payments"])


def settle_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return settlement.settle_payments(t["fines"], t["payments"])


def double_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.double_loans(Tables(spark, tables_dir)["loans"])


def reconcile_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lending.reconcile_inventory(t["books"], t["loans"])


def book_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lending.book_credits(t["book_authors"], t["authors"])


def reservation_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lending.reservation_queue(Tables(spark, tables_dir)["reservations"]).select(
        "reservation_id", "book_id", "member_id", "queue_position")


def hold_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return lending.hold_candidates(t["reservations"], t["copies"], t["loans"])


def forecast_hold_dates(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF, loan_days: int = 14) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hold_forecast.forecast_hold_dates(t["reservations"], t["copies"], t["loans"], as_of, loan_days)


def allocate_holds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allocations, written to ``<output>/allocate_holds`` for pickup notices."""
    t = Tables(spark, tables_dir)
    out = f"{output_dir(spark)}/allocate_holds"
    sinks.write_folder(lending.allocate_holds(t["reservations"], t["copies"], t["loans"]), out)
    return spark.read.parquet(out)


# --- hierarchy, similarity, approximate statistics ----------------------------------

def category_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.category_closure(Tables(spark, tables_dir)["categories"])


def category_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.category_paths(Tables(spark, tables_dir)["categories"])


def category_paths_with_missing_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy.category_paths_with_missing_parents(Tables(spark, tables_dir)["categories"])


def category_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hierarchy.category_rollup(t["categories"], t["books"])


def category_loan_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hierarchy.category_loan_rollup(t["categories"], t["books"], t["loans"])


def duplicate_titles(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    return similarity.duplicate_titles(Tables(spark, tables_dir)["books"], threshold)


def distinct_borrowers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_borrowers_approx(Tables(spark, tables_dir)["loans"])


def loan_duration_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.loan_duration_quantiles_approx(Tables(spark, tables_dir)["loans"])


def hot_books_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.hot_books_approx(Tables(spark, tables_dir)["transaction_log"])


def dedup_transaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without replays, written to ``<output>/transaction_log_dedup``."""
    out = f"{output_dir(spark)}/transaction_log_dedup"
    sinks.write_folder(lookups.dedup_transaction_log(Tables(spark, tables_dir)["transaction_log"]), out)
    return spark.read.parquet(out)


# --- jobs that write ------------------------------------------------------------------

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def load_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.load_snapshot(Tables(spark, tables_dir), f"{output_dir(spark)}/snapshot")


def prepare_database_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows; the others are written under ``<output>/database_load``."""
    return loading.prepare_database_load(Tables(spark, tables_dir), f"{output_dir(spark)}/database_load")


def merge_duplicate_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["members", "loans", "reservations", "fines", "payments", "transaction_log"]
    return maintenance.merge_duplicate_members(Tables(spark, tables_dir, names), f"{output_dir(spark)}/merged_members")


def migrate_to_small_schema(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Rows that do not fit; the others are written under ``<output>/small_schema``."""
    return migration.migrate_to_small_schema(Tables(spark, tables_dir), now, f"{output_dir(spark)}/small_schema")


def pseudonymise_loans(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The published loan history, written to ``<output>/published_loans``.
    Without a ``secret`` each run makes one of its own and forgets it."""
    t, out = Tables(spark, tables_dir), f"{output_dir(spark)}/published_loans"
    sinks.write_folder(circulation.pseudonymise_loans(t["loans"], t["members"], secret or secrets.token_hex(32)), out)
    return spark.read.parquet(out)


def publish_catalog(spark: SparkSession, tables_dir: str, database: str = "library",
                    replace: bool = True) -> DataFrame:
    return maintenance.publish_catalog(Tables(spark, tables_dir), database,
                                       f"{output_dir(spark)}/catalog/{database}", replace)


def publish_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return maintenance.publish_reports(Tables(spark, tables_dir), as_of, f"{output_dir(spark)}/reports")


def nightly_close(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                  daily_rate: Decimal = DAILY_RATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.nightly_close(t["loans"], t["reservations"], t["fines"], as_of, daily_rate,
                                     f"{output_dir(spark)}/nightly_close/as_of={as_of.isoformat()}")


def rebuild_inventory_counts(spark: SparkSession, tables_dir: str, now: dt.datetime = NOW) -> DataFrame:
    """Books with recomputed available copies, written to ``<output>/inventory/books``."""
    t = Tables(spark, tables_dir)
    rebuilt = lending.rebuild_inventory_counts(t["books"], t["loans"], now)
    sinks.write_folder(rebuilt.drop("changed"), f"{output_dir(spark)}/inventory/books")
    return rebuilt.select("book_id", "available_copies", "changed")


def delete_members_restrict(spark: SparkSession, tables_dir: str,
                            registered_before: dt.date = dt.date(2015, 1, 1)) -> DataFrame:
    """Delete members expired and registered before ``registered_before``."""
    where = label_is("status", "expired") & (F.col("registration_date") < F.lit(registered_before))
    return maintenance.delete_members_restrict(Tables(spark, tables_dir), where,
                                               f"{output_dir(spark)}/delete_members")


def delete_authors_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete incomplete author records: no birth date and no nationality."""
    where = F.col("birth_date").isNull() & F.col("nationality").isNull()
    return maintenance.delete_authors_cascade(Tables(spark, tables_dir), where,
                                              f"{output_dir(spark)}/delete_authors")


def delete_fines_set_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete waived fines, clearing the fine reference of their payments."""
    return maintenance.delete_fines_set_null(Tables(spark, tables_dir), label_is("status", "waived"),
                                             f"{output_dir(spark)}/delete_fines")


def rekey_categories(spark: SparkSession, tables_dir: str, offset: int = 10000) -> DataFrame:
    return maintenance.renumber_leaf_categories(Tables(spark, tables_dir), offset,
                                                f"{output_dir(spark)}/rekey_categories")


def withdraw_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return maintenance.withdraw_copies(t["copies"], t["loans"], t["reservations"], f"{output_dir(spark)}/withdraw_copies")


def assign_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version-4 UUID per payment, materialised once."""
    payments = Tables(spark, tables_dir)["payments"].select("payment_id")
    return writes.assign_uuid(payments, "payment_uuid")


# --- streams ---------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, job: str, tables_dir: str, table: str) -> str:
    """A folder for a stream's progress and results.  A rerun goes on there and
    reads only new files; once a file read before has changed or gone, the
    stream starts over in a folder of its own."""
    checkpoint_dir(spark)
    root = f"{output_dir(spark)}/streams/{job}/{zlib.crc32(tables_dir.encode()):08x}"
    now = spark.read.parquet(table_path(tables_dir, table)).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").alias("changed")).distinct()
    try:
        known = spark.read.parquet(f"{root}/files")
    except AnalysisException:   # the first run
        attempt = 0
    else:
        attempt = known.agg(F.max("attempt")).first()[0]
        read = known.filter(F.col("attempt") == attempt).drop("attempt").checkpoint()
        attempt += not read.join(now, ["path", "size", "changed"], "left_anti").isEmpty()
    now.write.mode("overwrite").parquet(f"{root}/files/attempt={attempt}")
    return f"{root}/{attempt}"


def _stream_path(tables_dir: str, table: str) -> str:
    # A one-element glob, so a table stored as one file or as a folder of
    # files is read the same way by the file stream source.
    return f"{tables_dir.rstrip('/')}/{{{table}.parquet}}"


def stream_log_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _stream_dir(spark, "log_activity", tables_dir, "transaction_log")
    src = log_stream.read_stream(spark, "transaction_log", _stream_path(tables_dir, "transaction_log"))
    log_stream.start_log_activity(src, f"{base}/result", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/result")


def stream_payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _stream_dir(spark, "payment_totals", tables_dir, "payments")
    src = log_stream.read_stream(spark, "payments", _stream_path(tables_dir, "payments"))
    log_stream.start_payment_totals(src, f"{base}/result", f"{base}/checkpoint").awaitTermination()
    return log_stream.read_payment_totals(spark, f"{base}/result")


def ingest_transaction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _stream_dir(spark, "ingest_log", tables_dir, "transaction_log")
    src = log_stream.read_stream(spark, "transaction_log", _stream_path(tables_dir, "transaction_log"))
    log_stream.start_ingest(src, f"{base}/log", f"{base}/checkpoint").awaitTermination()
    return log_stream.read_ingested(spark, f"{base}/log").select("log_id", "outcome", "transaction_type")

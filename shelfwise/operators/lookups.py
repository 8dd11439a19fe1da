"""Bulk lookups and activity summaries over loans, holds, copies and the log.

Each function answers, for a whole table of probes or for every key at once,
the question a database index would answer one row at a time: open loans
per borrower or copy, copies per status, ISBN and e-mail resolution, title
search, due-date ranges, activity per period.

Aggregations run with map-side partial aggregation, so a hot key (one book
in a tenth of all rows) never sends its raw rows to a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import (
    collated, json_value, label_is, tidy_label, utc_date, utc_month,
)


def open_loans(loans: DataFrame, by: str) -> DataFrame:
    """Count and earliest due date of unreturned loans (NULL ``return_date``,
    any status) per ``by`` column; NULL ``by`` values are left out."""
    return (
        loans.filter(F.col("return_date").isNull() & F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("open_loans"), F.min("due_date").alias("earliest_due"))
    )


def copies_by_status(copies: DataFrame) -> DataFrame:
    """Copies per stored status, compared exactly; NULL is its own group."""
    return copies.groupBy("status").agg(F.count(F.lit(1)).alias("copies"))


def lookup_keys(df: DataFrame, probes: DataFrame, column: str, returning: list[str],
                probe_col: str = "probe", collated_match: bool = False) -> DataFrame:
    """Resolve a table of probe values against ``df[column]``, keeping misses.

    Values match ignoring trailing spaces, or also case and accents when
    ``collated_match`` is set.  One row per (probe, matching row); a probe
    that matches nothing gives one row with NULL ``returning`` columns.
    """
    fold = collated if collated_match else F.rtrim
    rows = df.select(fold(column).alias("_k"), *returning).filter(F.col("_k").isNotNull())
    p = probes.select(F.col(probe_col).alias("probe")).withColumn("_k", fold("probe"))
    return p.join(rows, "_k", "left").select("probe", *returning)


def lookup_isbn(books: DataFrame, probes: DataFrame, probe_col: str = "probe") -> DataFrame:
    """Resolve ISBN probes to books, equal ignoring trailing spaces; a probe
    that matches nothing gives one row with NULL book columns."""
    return lookup_keys(books, probes, "isbn", ["book_id", "title"], probe_col)


def lookup_member_email(members: DataFrame, probes: DataFrame, probe_col: str = "probe") -> DataFrame:
    """Resolve e-mail probes to members ignoring case, accents and trailing
    spaces; misses keep one row with NULL ``member_id``."""
    return lookup_keys(members, probes, "email", ["member_id"], probe_col, collated_match=True)


def title_match(books: DataFrame, text: str) -> DataFrame:
    """Books whose lower-cased title contains the lower-cased ``text``;
    ``match`` is ``exact``, ``prefix`` or ``substring``."""
    t = F.lower(F.col("title"))
    q = F.lower(F.lit(text))
    return books.filter(t.contains(q)).select(
        "book_id", "title",
        F.when(t == q, "exact").when(t.startswith(q), "prefix").otherwise("substring").alias("match"),
    )


def loans_due(loans: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Unreturned loans with ``start <= due_date < end``, any status."""
    return loans.filter(
        F.col("return_date").isNull() & (F.col("due_date") >= F.lit(start)) & (F.col("due_date") < F.lit(end))
    ).select("loan_id", "member_id", "book_id", "due_date")


def loan_volume(loans: DataFrame, grain: str = "month") -> DataFrame:
    """Loans and distinct borrowers per period of ``loan_date``."""
    period = F.trunc("loan_date", grain) if grain in ("month", "year", "quarter") else F.date_trunc(grain, "loan_date").cast("date")
    return loans.filter(F.col("loan_date").isNotNull()).groupBy(period.alias(grain)).agg(
        F.count(F.lit(1)).alias("loans"), F.countDistinct("member_id").alias("borrowers"))


def reservation_demand(reservations: DataFrame, books: DataFrame) -> DataFrame:
    """Waiting (``active``) holds per book beside its stored available copies."""
    waiting = reservations.filter(label_is("status", "active")).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("waiting_holds"))
    return waiting.join(books.select("book_id", "available_copies"), "book_id", "left").select(
        "book_id", "waiting_holds", "available_copies")


def log_activity(log: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Distinct transactions per UTC day and tidied type in ``[start, end)``."""
    return (
        log.filter((F.col("transaction_date") >= F.lit(start)) & (F.col("transaction_date") < F.lit(end)))
        .groupBy(utc_date("transaction_date").alias("day"), tidy_label("transaction_type").alias("transaction_type"))
        .agg(F.countDistinct("log_id").alias("transactions"))
    )


def member_history(log: DataFrame, n: int = 5) -> DataFrame:
    """Each member's ``n`` latest distinct transactions.

    Replays are identical copies of a row, so ``dense_rank`` gives them one
    rank; the filter on the rank lets Spark cut every member to its top rows
    on the map side (window group limit) before the shuffle, so a very active
    member never brings all its rows to one task.
    """
    w = Window.partitionBy("member_id").orderBy(F.col("transaction_date").desc_nulls_last(),
                                                F.col("log_id").desc())
    return (
        log.filter(F.col("member_id").isNotNull())
        .select("member_id", "log_id", "transaction_type", "transaction_date")
        .withColumn("rank", F.dense_rank().over(w))
        .filter(F.col("rank") <= n)
        .dropDuplicates(["member_id", "log_id"])
        .select("member_id", F.col("rank").cast("int").alias("rank"), "log_id", "transaction_type",
                "transaction_date")
    )


def member_activity(loans: DataFrame, reservations: DataFrame, fines: DataFrame) -> DataFrame:
    """Rows per (member, source table, tidied status); NULL status kept."""
    parts = [df.select("member_id", F.lit(src).alias("source"), tidy_label("status").alias("status"))
             for src, df in (("loans", loans), ("reservations", reservations), ("fines", fines))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy("member_id", "source", "status").agg(F.count(F.lit(1)).alias("rows"))


def staff_workload(log: DataFrame) -> DataFrame:
    """Distinct transactions per staff member and UTC month."""
    return (
        log.filter(F.col("staff_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("staff_id", utc_month("transaction_date").alias("month"))
        .agg(F.countDistinct("log_id").alias("transactions"))
    )


def top_borrowed_books(loans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most borrowed books per calendar year (ties by book_id).

    Loans are counted per (year, book) with partial aggregation first, so a
    bestseller's loans are summed on the map side; the ranking then sees one
    row per book and year.
    """
    per = loans.filter(F.col("loan_date").isNotNull()).groupBy(
        F.year("loan_date").alias("year"), "book_id").agg(F.count(F.lit(1)).alias("loans"))
    w = Window.partitionBy("year").orderBy(F.col("loans").desc(), F.col("book_id").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"), "book_id", "loans")


def author_loan_counts(loans: DataFrame, book_authors: DataFrame, authors: DataFrame) -> DataFrame:
    """Loans per author, crediting every distinct existing author of the
    borrowed book once per loan."""
    per_book = loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    links = book_authors.select("book_id", "author_id").distinct().join(
        authors.select("author_id"), "author_id", "left_semi")
    return per_book.join(links, "book_id").groupBy("author_id").agg(F.sum("n").cast("bigint").alias("loans"))


def unapplied_payments(payments: DataFrame, fines: DataFrame) -> DataFrame:
    """Payments with no fine (``no_fine``) or an unknown fine (``missing_fine``)."""
    cols = ["payment_id", "member_id", "amount_cents"]
    none = payments.filter(F.col("fine_id").isNull()).select(*cols, F.lit("no_fine").alias("reason"))
    missing = (
        payments.filter(F.col("fine_id").isNotNull())
        .join(fines.select("fine_id"), "fine_id", "left_anti")
        .select(*cols, F.lit("missing_fine").alias("reason"))
    )
    return none.unionByName(missing)


def category_contents(categories: DataFrame, books: DataFrame) -> DataFrame:
    """Books filed directly in each category; empty categories get 0."""
    per = books.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("books"))
    return categories.select("category_id").join(per, "category_id", "left").select(
        "category_id", F.coalesce("books", F.lit(0)).cast("bigint").alias("books"))


def dedup_transaction_log(log: DataFrame) -> DataFrame:
    """One row per ``log_id``; replays are identical copies, late rows stay."""
    return log.dropDuplicates(["log_id"])


PAYLOAD_FIELDS = {"loan_id": "bigint", "channel": "string", "amount_cents": "bigint"}

# JSON value kinds accepted for each requested type, as variant type names.
_JSON_KINDS = {
    "bigint": ["TINYINT", "SMALLINT", "INT", "BIGINT"],
    "string": ["STRING"],
    "boolean": ["BOOLEAN"],
}


def payload_field(value: Column, name: str, kind: str) -> Column:
    """A top-level key of a JSON variant as ``bigint``, ``string`` or
    ``boolean``; NULL where the value has another JSON type."""
    v = F.try_variant_get(value, f'$["{name}"]', "variant")
    return F.when(F.schema_of_variant(v).isin(_JSON_KINDS[kind]), F.try_variant_get(v, "$", kind)).alias(name)


def log_payload(log: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Typed fields from the JSON ``details`` of each distinct log entry.

    ``fields`` maps a top-level key to ``bigint``, ``string`` or ``boolean``.
    A repeated key keeps its last value; a field is NULL when the text is not
    a valid JSON object, lacks the key, or holds a value of another JSON type.
    """
    fields = fields or PAYLOAD_FIELDS
    return (
        dedup_transaction_log(log.select("log_id", "details"))
        .select("log_id", json_value("details").alias("value"))
        .select("log_id", *[payload_field(F.col("value"), k, t) for k, t in fields.items()])
    )


def loan_renewal_patterns(log: DataFrame) -> DataFrame:
    """Renewals per member and loan, to spot chronic renewers.

    Counts distinct log entries of type ``renewal`` that name a member.  The
    loan comes from the entry's payload; a member's entries without one form a
    row with a NULL loan.  ``member_renewals`` and ``member_loans`` total the
    member's entries and loans on each of the member's rows.
    """
    entries = dedup_transaction_log(log.filter(label_is("transaction_type", "renewal") & F.col("member_id").isNotNull()))
    per_loan = entries.select(
        "member_id", "transaction_date", payload_field(json_value("details"), "loan_id", "bigint")).groupBy(
        "member_id", "loan_id").agg(F.count(F.lit(1)).alias("renewals"), F.max("transaction_date").alias("last_renewal"))
    per_member = per_loan.groupBy("member_id").agg(
        F.sum("renewals").alias("member_renewals"), F.count("loan_id").alias("member_loans"))
    return per_loan.join(per_member, "member_id")


# Reference SQL (DuckDB dialect) with the standard parameters; tests compare
# the operators with it.

OPEN_LOANS_PER_MEMBER_SQL = """
SELECT member_id, count(*) AS open_loans, min(due_date) AS earliest_due
FROM loans WHERE return_date IS NULL AND member_id IS NOT NULL GROUP BY member_id
"""

OPEN_LOANS_PER_COPY_SQL = """
SELECT copy_id, count(*) AS open_loans, min(due_date) AS earliest_due
FROM loans WHERE return_date IS NULL AND copy_id IS NOT NULL GROUP BY copy_id
"""

COPIES_BY_STATUS_SQL = "SELECT status, count(*) AS copies FROM copies GROUP BY status"

TITLE_MATCH_SQL = """
SELECT book_id, title,
       CASE WHEN lower(title) = 'the silent' THEN 'exact'
            WHEN starts_with(lower(title), 'the silent') THEN 'prefix' ELSE 'substring' END AS match
FROM books WHERE contains(lower(title), 'the silent')
"""

LOANS_DUE_SQL = """
SELECT loan_id, member_id, book_id, due_date FROM loans
WHERE return_date IS NULL AND due_date >= DATE '2024-12-20' AND due_date < DATE '2025-01-10'
"""

LOAN_VOLUME_SQL = """
SELECT CAST(date_trunc('month', loan_date) AS DATE) AS month, count(*) AS loans,
       count(DISTINCT member_id) AS borrowers
FROM loans WHERE loan_date IS NOT NULL GROUP BY 1
"""

RESERVATION_DEMAND_SQL = """
SELECT r.book_id, count(*) AS waiting_holds, any_value(b.available_copies) AS available_copies
FROM reservations r LEFT JOIN books b ON b.book_id = r.book_id
WHERE lower(rtrim(r.status)) = 'active' GROUP BY r.book_id
"""

LOG_ACTIVITY_SQL = """
SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(transaction_type)) AS transaction_type,
       count(DISTINCT log_id) AS transactions
FROM transaction_log
WHERE transaction_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND transaction_date < TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY 1, 2
"""

MEMBER_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT member_id, log_id, transaction_type, transaction_date FROM transaction_log
           WHERE member_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY transaction_date DESC NULLS LAST,
                                   log_id DESC) AS rank FROM d)
SELECT member_id, CAST(rank AS INTEGER) AS rank, log_id, transaction_type, transaction_date FROM r WHERE rank <= 5
"""

MEMBER_ACTIVITY_SQL = """
SELECT member_id, source, status, count(*) AS rows FROM (
  SELECT member_id, 'loans' AS source, lower(trim(status)) AS status FROM loans
  UNION ALL SELECT member_id, 'reservations', lower(trim(status)) FROM reservations
  UNION ALL SELECT member_id, 'fines', lower(trim(status)) FROM fines)
GROUP BY 1, 2, 3
"""

STAFF_WORKLOAD_SQL = """
SELECT staff_id, CAST(date_trunc('month', transaction_date AT TIME ZONE 'UTC') AS DATE) AS month,
       count(DISTINCT log_id) AS transactions
FROM transaction_log WHERE staff_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2
"""

TOP_BORROWED_BOOKS_SQL = """
WITH c AS (SELECT CAST(year(loan_date) AS INTEGER) AS year, book_id, count(*) AS loans FROM loans
           WHERE loan_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY loans DESC, book_id) AS rank FROM c)
SELECT year, CAST(rank AS INTEGER) AS rank, book_id, loans FROM r WHERE rank <= 10
"""

AUTHOR_LOAN_COUNTS_SQL = """
WITH links AS (SELECT DISTINCT ba.book_id, ba.author_id FROM book_authors ba
               WHERE ba.author_id IN (SELECT author_id FROM authors))
SELECT links.author_id, CAST(count(*) AS BIGINT) AS loans FROM loans l JOIN links ON links.book_id = l.book_id
GROUP BY links.author_id
"""

UNAPPLIED_PAYMENTS_SQL = """
SELECT payment_id, member_id, amount_cents, 'no_fine' AS reason FROM payments WHERE fine_id IS NULL
UNION ALL
SELECT payment_id, member_id, amount_cents, 'missing_fine' FROM payments
WHERE fine_id IS NOT NULL AND fine_id NOT IN (SELECT fine_id FROM fines)
"""

CATEGORY_CONTENTS_SQL = """
SELECT c.category_id, CAST(count(b.book_id) AS BIGINT) AS books
FROM categories c LEFT JOIN books b ON b.category_id = c.category_id GROUP BY c.category_id
"""

# What the streaming jobs converge to over the whole table.
STREAM_LOG_ACTIVITY_SQL = """
SELECT CAST(transaction_date AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(transaction_type)) AS transaction_type,
       count(DISTINCT log_id) AS transactions
FROM transaction_log WHERE transaction_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_PAYMENT_TOTALS_SQL = """
SELECT fine_id, CAST(sum(amount_cents) AS BIGINT) AS paid_cents, count(*) AS payments,
       max(received_at) AS last_received_at
FROM payments WHERE fine_id IS NOT NULL GROUP BY fine_id
"""

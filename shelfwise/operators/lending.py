"""Lending operations: status sweeps, fines, balances, inventory, holds.

These jobs are not spelled out by the library's schema; the rules are ours
and are stated in each docstring.  All of them work on whole tables with
joins and aggregations; per-key figures are aggregated before they are
joined back, so a hot book or member only adds partial counts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import label, label_is, person_name
from shelfwise.functions.sequence import number_rows


def mark_overdue(loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Loans with status ``active`` due before ``as_of`` become ``overdue``;
    every other status is kept as stored (NULL included).  All columns kept."""
    late = F.coalesce(label_is("status", "active") & (F.col("due_date") < F.lit(as_of)), F.lit(False))
    return loans.withColumn("status", F.when(late, F.lit("overdue")).otherwise(F.col("status")))


def expire_reservations(reservations: DataFrame, as_of: dt.date) -> DataFrame:
    """Waiting (``active``) holds whose expiry date is before ``as_of`` become
    ``expired``; other rows keep their stored status."""
    lapsed = F.coalesce(label_is("status", "active") & (F.col("expiry_date") < F.lit(as_of)), F.lit(False))
    return reservations.withColumn("status", F.when(lapsed, F.lit("expired")).otherwise(F.col("status")))


def assess_fines(loans: DataFrame, fines: DataFrame, as_of: dt.date,
                 daily_rate: Decimal = Decimal("0.25")) -> DataFrame:
    """One new fine per late loan that is not lost and not yet fined.

    The loan's end is its return date, or ``as_of`` while it is open; it is
    late when the end is after the due date.  ``amount`` is days late times
    ``daily_rate``, in exact decimal arithmetic.
    """
    rate = F.lit(Decimal(daily_rate))
    end = F.coalesce(F.col("return_date"), F.lit(as_of))
    fined = fines.filter(F.col("loan_id").isNotNull()).select("loan_id")
    return (
        loans.filter(~F.coalesce(label_is("status", "lost"), F.lit(False)) & (end > F.col("due_date")))
        .join(fined, "loan_id", "left_anti")
        .select("loan_id", "member_id", F.datediff(end, F.col("due_date")).cast("bigint").alias("days_late"))
        .withColumn("amount", (F.col("days_late") * rate).cast("decimal(12,2)"))
    )


def fine_balances(fines: DataFrame, payments: DataFrame) -> DataFrame:
    """Cents owed and paid per fine, flagging a ``paid`` status that payments
    do not support (or the reverse).  Payments with no known fine are ignored."""
    paid = payments.filter(F.col("fine_id").isNotNull()).groupBy("fine_id").agg(
        F.sum("amount_cents").alias("paid_cents"))
    owed = (F.col("amount") * 100).cast("bigint")
    marked = F.coalesce(label_is("status", "paid"), F.lit(False))
    out = fines.select("fine_id", owed.alias("owed_cents"), marked.alias("marked_paid")).join(
        paid, "fine_id", "left")
    pc = F.coalesce(F.col("paid_cents"), F.lit(0)).cast("bigint")
    return out.select(
        "fine_id", "owed_cents", pc.alias("paid_cents"), (F.col("owed_cents") - pc).alias("balance_cents"),
        "marked_paid", (F.col("marked_paid") != (pc >= F.col("owed_cents"))).alias("mismatch"))


def double_loans(loans: DataFrame) -> DataFrame:
    """Open loans on a copy that has two or more open loans."""
    open_ = loans.filter(F.col("return_date").isNull() & F.col("copy_id").isNotNull()).select(
        "loan_id", "copy_id")
    counts = open_.groupBy("copy_id").agg(F.count(F.lit(1)).alias("open_on_copy")).filter(
        F.col("open_on_copy") >= 2)
    return open_.join(counts, "copy_id").select("loan_id", "copy_id", "open_on_copy")


def _open_per_book(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("return_date").isNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("open_loans"))


def reconcile_inventory(books: DataFrame, loans: DataFrame) -> DataFrame:
    """Books whose ``available_copies`` differs from total copies minus open
    loans (two NULLs agree; NULL against a value disagrees)."""
    b = books.select("book_id", "total_copies", "available_copies").join(
        _open_per_book(loans), "book_id", "left")
    ol = F.coalesce(F.col("open_loans"), F.lit(0)).cast("bigint")
    expected = (F.col("total_copies").cast("bigint") - ol)
    return b.select("book_id", "total_copies", "available_copies", ol.alias("open_loans"),
                    expected.alias("expected_available")).filter(
        ~F.col("available_copies").cast("bigint").eqNullSafe(F.col("expected_available")))


def rebuild_inventory_counts(books: DataFrame, loans: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Every book with ``available_copies`` recomputed as total copies minus
    open loans, floored at 0 (NULL when the total is NULL), ``changed`` when
    it differs from the stored value; ``updated_at`` moves on changed rows
    when ``now`` is given.  All book columns are kept."""
    b = books.join(_open_per_book(loans), "book_id", "left")
    ol = F.coalesce(F.col("open_loans"), F.lit(0))
    # greatest() skips NULLs, so a NULL total must be kept NULL explicitly.
    new = F.when(F.col("total_copies").isNotNull(),
                 F.greatest(F.col("total_copies") - ol, F.lit(0))).cast("int")
    out = b.withColumn("_new", new).withColumn(
        "changed", ~F.col("_new").eqNullSafe(F.col("available_copies")))
    if now is not None:
        out = out.withColumn("updated_at", F.when(F.col("changed"), F.lit(now)).otherwise(F.col("updated_at")))
    return out.withColumn("available_copies", F.col("_new")).drop("_new", "open_loans").select(
        *books.columns, "changed")


ROLE_ORDER = ("primary", "co-author", "editor", "translator")


def book_credits(book_authors: DataFrame, authors: DataFrame) -> DataFrame:
    """One credit line per book: contributor names joined with ``'; '`` in
    role order (primary, co-author, editor, translator, then other or NULL
    roles), then by author id.  Repeated links count once; links to unknown
    authors are skipped."""
    place = F.array_position(F.array(*[F.lit(r) for r in ROLE_ORDER]), F.col("_role"))  # 0 if not listed
    rank = F.coalesce(F.nullif(place, F.lit(0)), F.lit(len(ROLE_ORDER) + 1))
    links = book_authors.select("book_id", "author_id", label("author_role").alias("_role")).distinct()
    names = authors.select("author_id", F.coalesce(person_name("first_name", "last_name"), F.lit("")).alias("_name"))
    entries = links.join(names, "author_id").select(
        "book_id", F.struct(rank.alias("r"), F.col("author_id").alias("a"), F.col("_name").alias("n")).alias("e"))
    return entries.groupBy("book_id").agg(F.array_sort(F.collect_list("e")).alias("es")).select(
        "book_id", F.array_join(F.transform("es", lambda e: e["n"]), "; ").alias("credits"),
        F.size("es").cast("bigint").alias("n_credits"))


def waiting_holds(reservations: DataFrame) -> DataFrame:
    return reservations.filter(label_is("status", "active"))


def reservation_queue(reservations: DataFrame) -> DataFrame:
    """Queue position of every waiting hold within its book: priority
    ascending (NULLs last), then request time (NULLs last), then key.

    Numbering is range-partitioned, so a book holding a large share of all
    holds is still numbered as one gap-free sequence without sending its
    whole queue to one task.
    """
    holds = waiting_holds(reservations).select("reservation_id", "book_id", "member_id", "copy_id",
                                               "priority_order", "reservation_date")
    order = [F.col("priority_order").asc_nulls_last(), F.col("reservation_date").asc_nulls_last(),
             F.col("reservation_id").asc_nulls_last()]
    return number_rows(holds, ["book_id"], order, "queue_position")


def _free_copies(copies: DataFrame, loans: DataFrame) -> DataFrame:
    on_loan = loans.filter(F.col("return_date").isNull() & F.col("copy_id").isNotNull()).select("copy_id")
    return copies.select("copy_id", "book_id").filter(F.col("copy_id").isNotNull()).distinct().join(
        on_loan, "copy_id", "left_anti")


def hold_candidates(reservations: DataFrame, copies: DataFrame, loans: DataFrame) -> DataFrame:
    """(hold, copy) pairs: the named copy, else every copy of the hold's book,
    that exists and is not on an open loan.  Copy status is not considered."""
    holds = waiting_holds(reservations).select("reservation_id", "book_id", "copy_id")
    free = _free_copies(copies, loans)
    named = holds.filter(F.col("copy_id").isNotNull()).select("reservation_id", "copy_id").join(
        free.select("copy_id"), "copy_id", "left_semi")
    unnamed = holds.filter(F.col("copy_id").isNull()).select("reservation_id", "book_id").join(
        free, "book_id").select("reservation_id", "copy_id")
    return named.select("reservation_id", "copy_id").unionByName(unnamed)


_ALLOC_SCHEMA = "reservation_id long, copy_id long"


def allocate_holds(reservations: DataFrame, copies: DataFrame, loans: DataFrame,
                   buckets: int | None = None) -> DataFrame:
    """Assign free copies to waiting holds, each copy at most once.

    Holds are served in order of book, then queue position; a hold naming a
    copy gets it if still free, any other hold gets the smallest free copy of
    its book.  Copies form independent pools (one per book), and only holds
    that can still win are kept before the greedy pass: the first ``m``
    unnamed holds of a pool with ``m`` free copies, and the first named hold
    of each free copy.  Every pool therefore reaches the greedy pass with at
    most three rows per free copy, however long its queue.  The greedy pass
    is sequential by nature and runs as a grouped pandas function; pools are
    hashed into ``buckets`` groups so each call settles many small pools.
    """
    spark = reservations.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    q = reservation_queue(reservations).select("reservation_id", "book_id", "copy_id", "queue_position")
    free = _free_copies(copies, loans)
    per_pool = free.groupBy(F.col("book_id").alias("pool")).agg(F.count(F.lit(1)).alias("m"))

    unnamed = q.filter(F.col("copy_id").isNull())
    unnamed = number_rows(unnamed, ["book_id"], [F.col("queue_position").asc()], "_k").join(
        per_pool, F.col("book_id") == F.col("pool")).filter(F.col("_k") <= F.col("m")).select(
        "pool", "reservation_id", "book_id", "queue_position", F.lit(None).cast("long").alias("copy_id"))

    first_named = q.filter(F.col("copy_id").isNotNull()).groupBy("copy_id").agg(
        F.min(F.struct("book_id", "queue_position", "reservation_id")).alias("h"))
    named = first_named.join(free, "copy_id").select(
        F.col("book_id").alias("pool"), F.col("h.reservation_id").alias("reservation_id"),
        F.col("h.book_id").alias("book_id"), F.col("h.queue_position").alias("queue_position"),
        "copy_id")

    holds = unnamed.unionByName(named).withColumn("kind", F.lit("h"))
    pools = free.select(F.col("book_id").alias("pool"), F.lit(None).cast("long").alias("reservation_id"),
                        F.lit(None).cast("long").alias("book_id"), F.lit(None).cast("long").alias("queue_position"),
                        "copy_id", F.lit("c").alias("kind"))
    # Without NULLs, pandas keeps ids as whole numbers of full precision.
    rows = holds.unionByName(pools).fillna(-1).withColumn("_bucket", F.pmod(F.xxhash64("pool"), F.lit(n)))

    # Defined here so it travels to the workers by value, needing only
    # numpy and pandas there.
    def allocate_pools(rows: pd.DataFrame) -> pd.DataFrame:
        """Greedy allocation for every pool in one bucket, in a single pass.

        ``rows`` mixes free copies (``kind == 'c'``) and candidate holds
        (``kind == 'h'``) of several pools.  Sorted by pool, then copies before
        holds, copies by id and holds by (book, queue position), each pool is
        settled as its rows stream by.
        """
        if rows.empty:
            return pd.DataFrame({"reservation_id": pd.Series([], dtype="int64"),
                                 "copy_id": pd.Series([], dtype="int64")})
        is_hold = (rows["kind"] == "h").to_numpy()
        copy = rows["copy_id"].to_numpy()
        order = np.lexsort((rows["queue_position"].to_numpy(), rows["book_id"].to_numpy(),
                            np.where(is_hold, 0, copy), is_hold, rows["pool"].to_numpy()))
        pool_col = rows["pool"].to_numpy()[order]
        hold = is_hold[order]
        copy = copy[order]
        rid = rows["reservation_id"].to_numpy()[order]
        out_r: list[int] = []
        out_c: list[int] = []
        current = None
        free: list[int] = []
        taken: set[int] = set()
        nxt = 0
        for j in range(len(order)):
            if pool_col[j] != current:
                current, free, taken, nxt = pool_col[j], [], set(), 0
            if not hold[j]:
                free.append(int(copy[j]))
            elif copy[j] < 0:
                while nxt < len(free) and free[nxt] in taken:
                    nxt += 1
                if nxt < len(free):
                    taken.add(free[nxt])
                    out_r.append(int(rid[j]))
                    out_c.append(free[nxt])
            elif int(copy[j]) not in taken:
                taken.add(int(copy[j]))
                out_r.append(int(rid[j]))
                out_c.append(int(copy[j]))
        return pd.DataFrame({"reservation_id": pd.Series(out_r, dtype="int64"),
                             "copy_id": pd.Series(out_c, dtype="int64")})

    return rows.groupBy("_bucket").applyInPandas(allocate_pools, _ALLOC_SCHEMA)


def fine_aging(fines: DataFrame, as_of: dt.date) -> DataFrame:
    """Unpaid fines per member by age on ``as_of``, in cents: 0-30, 31-90,
    91-365 and over 365 days since ``fine_date`` (fines dated after
    ``as_of`` count as 0 days old).  One row per member with an unpaid fine;
    fines are summed map-side per member."""
    age = F.greatest(F.datediff(F.lit(as_of), F.col("fine_date")), F.lit(0))
    cents = (F.col("amount") * 100).cast("bigint")

    def bucket(lo, hi):
        cond = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        return F.coalesce(F.sum(F.when(cond, cents)), F.lit(0)).cast("bigint")

    return fines.filter(label_is("status", "unpaid") & F.col("fine_date").isNotNull()).groupBy("member_id").agg(
        bucket(0, 30).alias("cents_0_30"), bucket(31, 90).alias("cents_31_90"),
        bucket(91, 365).alias("cents_91_365"), bucket(366, None).alias("cents_over_365"),
        F.count(F.lit(1)).alias("unpaid_fines"))


# Reference SQL (DuckDB dialect) with as_of 2025-01-01 and a daily rate of
# 0.25; tests compare the operators with it.

MARK_OVERDUE_SQL = """
SELECT loan_id, CASE WHEN lower(rtrim(status)) = 'active' AND due_date < DATE '2025-01-01' THEN 'overdue'
                     ELSE status END AS status FROM loans
"""

EXPIRE_RESERVATIONS_SQL = """
SELECT reservation_id, CASE WHEN lower(rtrim(status)) = 'active' AND expiry_date < DATE '2025-01-01'
                            THEN 'expired' ELSE status END AS status FROM reservations
"""

ASSESS_FINES_SQL = """
SELECT loan_id, member_id, CAST(coalesce(return_date, DATE '2025-01-01') - due_date AS BIGINT) AS days_late,
       CAST((coalesce(return_date, DATE '2025-01-01') - due_date) * 0.25 AS DECIMAL(12,2)) AS amount
FROM loans
WHERE coalesce(lower(rtrim(status)), '') <> 'lost' AND coalesce(return_date, DATE '2025-01-01') > due_date
  AND loan_id NOT IN (SELECT loan_id FROM fines WHERE loan_id IS NOT NULL)
"""

FINE_BALANCES_SQL = """
WITH p AS (SELECT fine_id, sum(amount_cents) AS paid FROM payments WHERE fine_id IS NOT NULL GROUP BY fine_id),
f AS (SELECT fine_id, CAST(amount * 100 AS BIGINT) AS owed, coalesce(lower(rtrim(status)) = 'paid', false) AS mp,
             CAST(coalesce(p.paid, 0) AS BIGINT) AS paid
      FROM fines LEFT JOIN p USING (fine_id))
SELECT fine_id, owed AS owed_cents, paid AS paid_cents, owed - paid AS balance_cents, mp AS marked_paid,
       mp <> (paid >= owed) AS mismatch FROM f
"""

DOUBLE_LOANS_SQL = """
WITH o AS (SELECT loan_id, copy_id FROM loans WHERE return_date IS NULL AND copy_id IS NOT NULL),
c AS (SELECT copy_id, count(*) AS n FROM o GROUP BY copy_id HAVING count(*) >= 2)
SELECT o.loan_id, o.copy_id, c.n AS open_on_copy FROM o JOIN c USING (copy_id)
"""

RECONCILE_INVENTORY_SQL = """
WITH o AS (SELECT book_id, count(*) AS n FROM loans WHERE return_date IS NULL GROUP BY book_id),
b AS (SELECT book_id, total_copies, available_copies, CAST(coalesce(o.n, 0) AS BIGINT) AS open_loans,
             CAST(total_copies AS BIGINT) - coalesce(o.n, 0) AS expected_available
      FROM books LEFT JOIN o USING (book_id))
SELECT book_id, total_copies, available_copies, open_loans, CAST(expected_available AS BIGINT) AS expected_available
FROM b WHERE available_copies IS DISTINCT FROM expected_available
"""

BOOK_CREDITS_SQL = """
WITH l AS (SELECT DISTINCT book_id, author_id, lower(rtrim(author_role)) AS role FROM book_authors),
e AS (SELECT l.book_id, l.author_id,
             coalesce(list_position(['primary', 'co-author', 'editor', 'translator'], l.role), 5) AS r,
             coalesce(a.first_name || ' ' || a.last_name, '') AS n
      FROM l JOIN authors a ON a.author_id = l.author_id)
SELECT book_id, string_agg(n, '; ' ORDER BY r, author_id) AS credits, count(*) AS n_credits FROM e GROUP BY book_id
"""

RESERVATION_QUEUE_SQL = """
SELECT reservation_id, book_id, member_id,
       row_number() OVER (PARTITION BY book_id ORDER BY priority_order ASC NULLS LAST,
                          reservation_date ASC NULLS LAST, reservation_id) AS queue_position
FROM reservations WHERE lower(rtrim(status)) = 'active'
"""

HOLD_CANDIDATES_SQL = """
WITH h AS (SELECT * FROM reservations WHERE lower(rtrim(status)) = 'active'),
free AS (SELECT DISTINCT copy_id, book_id FROM copies
         WHERE copy_id NOT IN (SELECT copy_id FROM loans WHERE return_date IS NULL AND copy_id IS NOT NULL))
SELECT h.reservation_id, f.copy_id FROM h JOIN (SELECT DISTINCT copy_id FROM free) f ON f.copy_id = h.copy_id
UNION ALL
SELECT h.reservation_id, f.copy_id FROM h JOIN free f ON f.book_id = h.book_id WHERE h.copy_id IS NULL
"""

FINE_AGING_SQL = """
WITH f AS (SELECT member_id, CAST(amount * 100 AS BIGINT) AS c,
                  greatest(DATE '2025-01-01' - fine_date, 0) AS age
           FROM fines WHERE lower(rtrim(status)) = 'unpaid' AND fine_date IS NOT NULL)
SELECT member_id,
       CAST(coalesce(sum(c) FILTER (WHERE age <= 30), 0) AS BIGINT) AS cents_0_30,
       CAST(coalesce(sum(c) FILTER (WHERE age BETWEEN 31 AND 90), 0) AS BIGINT) AS cents_31_90,
       CAST(coalesce(sum(c) FILTER (WHERE age BETWEEN 91 AND 365), 0) AS BIGINT) AS cents_91_365,
       CAST(coalesce(sum(c) FILTER (WHERE age > 365), 0) AS BIGINT) AS cents_over_365,
       count(*) AS unpaid_fines
FROM f GROUP BY member_id
"""

"""Questions about the loan history: how many copies a book needs, what is
borrowed together, whether loans and log agree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import json_value, label, month_start, tidy_label
from shelfwise.model import MEMBERSHIP_TYPES
from shelfwise.operators.hierarchy import category_closure
from shelfwise.operators.lookups import payload_field

BUSY = 1000   # books of one member that a task pairs with the member's other books


def peak_copies_out(books: DataFrame, loans: DataFrame, as_of: dt.date) -> DataFrame:
    """Most copies of each book on loan at once, and how long none was left.

    A loan is out from its ``loan_date`` up to, not including, the earlier of
    its ``return_date`` and ``as_of``.  Returns per book ``total_copies``;
    ``peak_out``; ``peak_day``, the earliest day with that many out;
    ``days_none_left``, days on which some were out and no copy was left, NULL
    without a total.

    Loans become one change of the count per book and day before any shuffle,
    so the running sum of a book covers its days, not its loans: a bestseller
    with a third of all loans has no more rows than there are days.
    """
    end = F.least(F.coalesce("return_date", F.lit(as_of)), F.lit(as_of))
    out = loans.select("book_id", "loan_date", end.alias("_end")).filter(F.col("_end") > F.col("loan_date"))
    change = F.explode(F.array(F.struct(F.col("loan_date").alias("day"), F.lit(1).alias("n")),
                               F.struct(F.col("_end").alias("day"), F.lit(-1).alias("n"))))
    changes = out.select("book_id", change.alias("c")).groupBy("book_id", F.col("c.day").alias("day")).agg(
        F.sum("c.n").alias("n")).filter("n <> 0")
    days = Window.partitionBy("book_id").orderBy("day")
    spans = changes.select("book_id", "day", F.sum("n").over(days).alias("out"), F.lead("day").over(days).alias("_next")).filter("out > 0")
    short = F.when(F.col("out") >= F.col("total_copies"), F.date_diff("_next", "day")).otherwise(0)
    totals = books.select("book_id", "total_copies")
    peaks = spans.join(totals, "book_id").groupBy("book_id").agg(
        F.max(F.struct("out", (-F.unix_date("day")).alias("d"))).alias("p"), F.sum(short).alias("none"))
    return totals.join(peaks, "book_id", "left").select(
        "book_id", "total_copies", F.coalesce("p.out", F.lit(0)).cast("bigint").alias("peak_out"),
        F.date_from_unix_date((-F.col("p.d")).cast("int")).alias("peak_day"),
        F.when(F.col("total_copies").isNotNull(), F.coalesce("none", F.lit(0))).cast("bigint").alias("days_none_left"))


def also_borrowed(loans: DataFrame, k: int = 5, busy: int = BUSY) -> DataFrame:
    """For every book the ``k`` books that most of its borrowers also borrowed.

    Returns ``book_id, rank, companion_id, shared_members``; equal numbers of
    members rank by ``companion_id``.  Every loan counts, and borrowing a book
    again adds nothing.

    Each pair of a member's books is made once, in one direction, and counted
    where it is made before it is shuffled.  A member with more than ``busy``
    books is dealt over several tasks: each takes a part of the books and pairs
    it with all.
    """
    had = loans.select("member_id", "book_id").filter("member_id IS NOT NULL AND book_id IS NOT NULL").distinct()
    heavy = had.groupBy("member_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > busy).select(
        "member_id", F.ceil(F.col("n") / busy).cast("int").alias("parts"))
    dealt = had.join(heavy, "member_id", "left").fillna(1, ["parts"])
    left = dealt.select("member_id", F.col("book_id").alias("a"), F.pmod(F.xxhash64("book_id"), "parts").cast("int").alias("part"))
    right = dealt.select("member_id", F.col("book_id").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = left.join(right, ["member_id", "part"]).filter("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("shared_members"))
    ways = F.explode(F.array(F.struct(F.col("a").alias("book_id"), F.col("b").alias("companion_id")),
                             F.struct(F.col("b").alias("book_id"), F.col("a").alias("companion_id"))))
    order = Window.partitionBy("book_id").orderBy(F.desc("shared_members"), "companion_id")
    return pairs.select(ways.alias("w"), "shared_members").select("w.*", "shared_members").withColumn(
        "rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "book_id", F.col("rank").cast("int").alias("rank"), "companion_id", "shared_members")


def reconcile_loans_with_log(loans: DataFrame, log: DataFrame) -> DataFrame:
    """Loans, returns and renewals that only one of loans and log records.

    Returns ``loan_id, problem`` with the problems ``loan_not_logged``,
    ``return_not_logged``, ``return_not_recorded``, ``renewals_differ`` (a NULL
    count passes) and ``unknown_loan``.  Log entries name their loan in their
    payload; replays count once.
    """
    entries = log.select("log_id", label("transaction_type").alias("type"), "details").filter(
        F.col("type").isin("loan", "return", "renewal")).select(
        "log_id", "type", payload_field(json_value("details"), "loan_id", "bigint")).filter("loan_id IS NOT NULL").distinct()
    logged = entries.groupBy("loan_id").agg(*[F.count_if(F.col("type") == t).alias(f"_{t}") for t in ("loan", "return", "renewal")])
    stored = loans.select("loan_id", "return_date", "renewal_count").distinct().withColumn("_stored", F.lit(True))
    both = stored.join(logged, "loan_id", "full").fillna(0, ["_loan", "_return", "_renewal"])
    back = F.col("return_date").isNotNull()
    problems = F.when(F.col("_stored").isNull(), F.array(F.lit("unknown_loan"))).otherwise(F.array_compact(F.array(
        F.when(F.col("_loan") == 0, "loan_not_logged"),
        F.when(back & (F.col("_return") == 0), "return_not_logged"),
        F.when(~back & (F.col("_return") > 0), "return_not_recorded"),
        F.when(F.col("renewal_count") != F.col("_renewal"), "renewals_differ"))))
    return both.select("loan_id", F.explode(problems).alias("problem")).distinct()


def pseudonymise_loans(loans: DataFrame, members: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """The loan history for outside researchers, without anybody's identity.

    ``reader`` is a keyed digest of the member: equal for equal members, and not
    to be worked out from the library's tables without ``secret``.  Books that
    fewer than ``k`` different members ever borrowed are NULL, as are membership
    types outside the declared list.  Of dates only the month of the loan and
    ``days_kept`` remain, and rows are in order of their pseudonyms, which says
    nothing about members or loans.  The secret is part of the query plan, so
    event logs of the run must stay private.
    """
    known = members.select("member_id", label("membership_type").alias("membership_type")).dropDuplicates(["member_id"])
    kind = F.when(F.col("membership_type").isin(*MEMBERSHIP_TYPES), F.col("membership_type"))
    common = loans.select("book_id", "member_id").distinct().groupBy("book_id").agg(F.count("member_id").alias("n")).filter(
        F.col("n") >= k).select("book_id", F.lit(True).alias("_common"))
    member = F.coalesce(F.col("member_id").cast("string"), F.lit("nobody"))
    reader = F.sha2(F.concat(F.lit(secret), F.sha2(F.concat(F.lit(secret), member), 256)), 256)
    made = loans.join(known, "member_id", "left").join(common, "book_id", "left").select(
        reader.alias("reader"), kind.alias("membership_type"), F.when(F.col("_common"), F.col("book_id")).alias("book_id"),
        month_start("loan_date").alias("loan_month"), F.date_diff("return_date", "loan_date").alias("days_kept"))
    # Spread by all published values, so that a frequent reader fills no task.
    return made.repartition(*made.columns).sortWithinPartitions(*made.columns)


def annual_statistics(loans: DataFrame, members: DataFrame, books: DataFrame, categories: DataFrame) -> DataFrame:
    """Loans, borrowers and titles per year, by membership type and subject area.

    A subject is the topmost category above a book's own; NULL for unknown books
    and categories, and for those caught in a parent cycle.  ``by_type`` and
    ``by_subject`` tell what a row is split by: both, one, or neither for the
    whole year; a column that it is not split by is NULL.  Borrowers and titles
    are counted once in each row, so they need not add up.

    Loans of one member and book in a year are counted together first, so the
    subtotals are made from far fewer rows than there are loans.
    """
    tops = category_closure(categories).filter(~F.col("cyclic")).groupBy("category_id").agg(
        F.max_by("ancestor_id", "depth").alias("subject_id"))
    subjects = books.select("book_id", "category_id").join(tops, "category_id").select("book_id", "subject_id").dropDuplicates(["book_id"])
    types = members.select("member_id", tidy_label("membership_type").alias("membership_type")).dropDuplicates(["member_id"])
    counted = loans.groupBy(F.year("loan_date").alias("year"), "member_id", "book_id").agg(F.count(F.lit(1)).alias("n")).join(
        types, "member_id", "left").join(subjects, "book_id", "left")
    year, kind, subject = F.col("year"), F.col("membership_type"), F.col("subject_id")
    totals = counted.groupingSets([[year, kind, subject], [year, kind], [year, subject], [year]], year, kind, subject).agg(
        (F.grouping("membership_type") == 0).alias("by_type"), (F.grouping("subject_id") == 0).alias("by_subject"),
        F.sum("n").alias("loans"), F.count_distinct("member_id").alias("borrowers"), F.count_distinct("book_id").alias("titles"))
    names = categories.select(F.col("category_id").alias("subject_id"), F.col("category_name").alias("subject_name")).dropDuplicates(["subject_id"])
    return totals.join(names, "subject_id", "left").select(
        "year", "by_type", "by_subject", "membership_type", "subject_id", "subject_name", "loans", "borrowers", "titles")


# Reference SQL (DuckDB dialect) with the standard parameters; tests compare
# the operators with it.

PEAK_COPIES_OUT_SQL = """
WITH o AS (SELECT book_id, loan_date AS s, least(coalesce(return_date, DATE '2025-01-01'), DATE '2025-01-01') AS e
           FROM loans),
d AS (SELECT book_id, CAST(unnest(generate_series(s, e - 1, INTERVAL 1 DAY)) AS DATE) AS day FROM o WHERE e > s),
n AS (SELECT book_id, day, count(*) AS out FROM d GROUP BY 1, 2),
p AS (SELECT n.book_id, max(out) AS peak_out, arg_min(day, (-out, day)) AS peak_day,
             count(*) FILTER (WHERE out >= total_copies) AS none_left
      FROM n JOIN books USING (book_id) GROUP BY 1)
SELECT b.book_id, b.total_copies, coalesce(peak_out, 0) AS peak_out, peak_day,
       CASE WHEN total_copies IS NOT NULL THEN coalesce(none_left, 0) END AS days_none_left
FROM books b LEFT JOIN p USING (book_id)
"""

ALSO_BORROWED_SQL = """
WITH h AS (SELECT DISTINCT member_id, book_id FROM loans WHERE member_id IS NOT NULL AND book_id IS NOT NULL),
c AS (SELECT a.book_id, b.book_id AS companion_id, count(*) AS shared_members
      FROM h a JOIN h b ON a.member_id = b.member_id AND a.book_id <> b.book_id GROUP BY 1, 2),
r AS (SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY shared_members DESC, companion_id) AS rank,
             companion_id, shared_members FROM c)
SELECT * FROM r WHERE rank <= 5
"""

RECONCILE_LOANS_WITH_LOG_SQL = """
WITH e AS (SELECT DISTINCT log_id, lower(rtrim(transaction_type)) AS type,
                  CASE WHEN json_valid(details) THEN TRY_CAST(details ->> '$.loan_id' AS BIGINT) END AS loan_id
           FROM transaction_log),
g AS (SELECT loan_id, count(*) FILTER (WHERE type = 'loan') AS l, count(*) FILTER (WHERE type = 'return') AS r,
             count(*) FILTER (WHERE type = 'renewal') AS n
      FROM e WHERE loan_id IS NOT NULL AND type IN ('loan', 'return', 'renewal') GROUP BY 1),
j AS (SELECT loans.loan_id, return_date, renewal_count, coalesce(l, 0) AS l, coalesce(r, 0) AS r, coalesce(n, 0) AS n
      FROM loans LEFT JOIN g USING (loan_id))
SELECT loan_id, 'loan_not_logged' AS problem FROM j WHERE l = 0
UNION ALL SELECT loan_id, 'return_not_logged' FROM j WHERE return_date IS NOT NULL AND r = 0
UNION ALL SELECT loan_id, 'return_not_recorded' FROM j WHERE return_date IS NULL AND r > 0
UNION ALL SELECT loan_id, 'renewals_differ' FROM j WHERE renewal_count <> n
UNION ALL SELECT loan_id, 'unknown_loan' FROM g WHERE loan_id NOT IN (SELECT loan_id FROM loans)
"""

ANNUAL_STATISTICS_SQL = """
WITH RECURSIVE w AS (
  SELECT category_id AS start, category_id AS top, [category_id] AS seen FROM categories
  UNION ALL
  SELECT start, p.category_id, list_append(seen, p.category_id) FROM w JOIN categories c ON c.category_id = w.top
  JOIN categories p ON p.category_id = c.parent_category_id
  WHERE len(seen) = len(list_distinct(seen))),
cyclic AS (SELECT DISTINCT start FROM w WHERE len(seen) > len(list_distinct(seen))),
tops AS (SELECT start AS category_id, arg_max(top, len(seen)) AS subject_id FROM w
         WHERE start NOT IN (SELECT start FROM cyclic) GROUP BY start),
l AS (SELECT CAST(year(loan_date) AS INTEGER) AS year, lower(trim(m.membership_type)) AS membership_type, subject_id,
             l.member_id, l.book_id
      FROM loans l LEFT JOIN members m ON m.member_id = l.member_id LEFT JOIN books b ON b.book_id = l.book_id
      LEFT JOIN tops t ON t.category_id = b.category_id),
g AS (SELECT year, grouping(membership_type) = 0 AS by_type, grouping(subject_id) = 0 AS by_subject, membership_type,
             subject_id, count(*) AS loans, count(DISTINCT member_id) AS borrowers, count(DISTINCT book_id) AS titles
      FROM l GROUP BY GROUPING SETS ((year, membership_type, subject_id), (year, membership_type), (year, subject_id), (year)))
SELECT year, by_type, by_subject, membership_type, subject_id, category_name AS subject_name, loans, borrowers, titles
FROM g LEFT JOIN categories c ON c.category_id = g.subject_id
"""

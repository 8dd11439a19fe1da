"""Jobs that change tables: loading, publishing, inserts, updates, deletes,
re-keying, merges and the nightly close.

Each job takes DataFrames and an output folder, writes the new tables there
and returns a small report DataFrame computed by Spark (usually read back
from what was written).  Output folders are per job and per table, so a
rerun replaces the earlier run's output of that job only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import label_in, label_is
from shelfwise.functions.sequence import number_rows
from shelfwise.model import TABLES, load_order, spec
from shelfwise.operators import lending, merging, reports, snapshots, writes
from shelfwise.operators.checks import row_violations
from shelfwise.session import checkpoint_dir, side_by_side
from shelfwise.sources.sinks import write_folder


def _count_rows(spark: SparkSession, rows: list[tuple[str, DataFrame]], name_col: str,
                count_col: str) -> DataFrame:
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias(count_col)).select(
        F.lit(n).alias(name_col), F.col(count_col)) for n, df in rows]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- loading ---------------------------------------------------------------------------

def load_snapshot(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate each raw table row by row and write it.

    Accepted rows go to ``<out_dir>/<table>/accepted`` with their declared
    columns and enum labels in the declared spelling; the others go to
    ``<out_dir>/<table>/quarantined`` with their stored values and the failed
    rules in ``failed_constraints``.  Uniqueness and references are not judged
    here (see the checks).
    """
    spark = next(iter(tables.values())).sparkSession

    def load(name: str) -> DataFrame:
        s, df = spec(name), tables[name]
        marked = df.withColumn("failed_constraints", writes.failed_rules(s))
        parts = {"accepted": writes.normalise_labels(marked.filter(F.size("failed_constraints") == 0), s).select(*df.columns),
                 "quarantined": marked.filter(F.size("failed_constraints") > 0)}
        counts = []
        for part, rows in parts.items():
            write_folder(rows, f"{out_dir}/{name}/{part}")
            counts.append(spark.read.parquet(f"{out_dir}/{name}/{part}").select(F.lit(part == "accepted").alias("fine")))
        return counts[0].unionByName(counts[1]).groupBy().agg(
            F.count(F.lit(1)).alias("rows_read"), F.count_if("fine").alias("rows_accepted"),
            F.count_if(~F.col("fine")).alias("rows_quarantined")).select(F.lit(name).alias("table_name"), "*")

    results = side_by_side(load, tables)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


# --- publishing --------------------------------------------------------------------------

def _sql_text(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def publish_catalog(tables: Mapping[str, DataFrame], database: str, location: str,
                    replace: bool = False) -> DataFrame:
    """Write the tables into ``database``, parents before children, with
    table and column descriptions.

    With ``replace`` off, any table that already exists makes the job fail
    before anything is written; with it on, existing tables are rebuilt.
    """
    spark = next(iter(tables.values())).sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{_sql_text(location)}'")
    order = load_order()
    names = sorted(tables, key=lambda n: (order[n], list(TABLES).index(n)))
    existing = [n for n in names if spark.catalog.tableExists(f"{database}.{n}")]
    if existing and not replace:
        raise ValueError(f"tables already exist in {database}: {', '.join(existing)}")
    for n in names:
        s = spec(n)
        full = f"`{database}`.`{n}`"
        df = tables[n].select(*[F.col(c.name).cast(c.dtype) for c in s.columns])
        df.write.mode("overwrite" if replace else "errorifexists").format("parquet") \
            .option("path", f"{location}/{n}").saveAsTable(f"{database}.{n}")
        if s.comment:
            spark.sql(f"COMMENT ON TABLE {full} IS '{_sql_text(s.comment)}'")
        for c in s.columns:
            if c.comment:
                spark.sql(f"ALTER TABLE {full} ALTER COLUMN `{c.name}` COMMENT '{_sql_text(c.comment)}'")
    rows = [spark.table(f"{database}.{n}").groupBy().agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(n).alias("table_name"), F.lit(order[n]).alias("load_order"), "row_count") for n in names]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def publish_reports(tables: Mapping[str, DataFrame], as_of: dt.date, out_dir: str) -> DataFrame:
    """Compute the availability, overdue and member reports for ``as_of`` and
    write each in full to ``<out_dir>/<report>/as_of=<date>``."""
    spark = next(iter(tables.values())).sparkSession
    t = tables
    made = {
        "available_books": reports.available_books(t["books"], t["book_authors"], t["authors"], t["categories"]),
        "overdue_books": reports.overdue_books(t["loans"], t["members"], t["books"], as_of),
        "member_loan_totals": reports.member_loan_totals(t["members"], t["loans"], t["fines"], as_of),
    }
    done = []
    for name, df in made.items():
        path = f"{out_dir}/{name}/as_of={as_of.isoformat()}"
        write_folder(df, path)
        done.append((name, spark.read.parquet(path)))
    return _count_rows(spark, done, "report", "rows")


# --- inserts ---------------------------------------------------------------------------------

def insert_members(existing: DataFrame, batch: DataFrame, now: dt.datetime, out_dir: str) -> DataFrame:
    """Fill defaults, validate a batch of members in ``member_id`` order and
    write accepted rows (appended to the existing members) and quarantined
    rows with their reason.  Returns one outcome row per batch row."""
    s = spec("members")
    filled = writes.apply_defaults(batch, s, now)
    res = writes.insert_quarantine(existing, filled, s, order=["member_id"])
    write_folder(existing.select(*s.column_names).unionByName(res.accepted.select(*s.column_names)),
                 f"{out_dir}/members")
    write_folder(res.quarantined, f"{out_dir}/members_quarantine")
    return res.outcomes


def insert_all_or_nothing(tables: Mapping[str, DataFrame], table: str, existing: DataFrame,
                          batch: DataFrame, out_dir: str) -> DataFrame:
    """Append ``batch`` to ``existing`` only if no row is bad; otherwise write
    nothing to the table and report the bad rows.  Returns one row:
    ``outcome, batch_rows, bad_rows``."""
    spark = batch.sparkSession
    s = spec(table)
    bad = writes.bad_rows_for_insert(tables, existing, batch, s)
    bad_path = f"{out_dir}/{table}_rejected_rows"
    write_folder(bad, bad_path)
    n_bad = spark.read.parquet(bad_path).count()
    n_batch = batch.count()
    if n_bad == 0:
        write_folder(existing.unionByName(batch.select(*existing.columns)), f"{out_dir}/{table}")
    outcome = "accepted" if n_bad == 0 else "rejected"
    return spark.createDataFrame([(outcome, n_batch, n_bad)], "outcome string, batch_rows long, bad_rows long")


# --- updates ---------------------------------------------------------------------------------

def update_members(members: DataFrame, changes: DataFrame, now: dt.datetime, out_dir: str) -> DataFrame:
    """Apply keyed member changes, restamp ``updated_at`` where a value really
    changed, revalidate the changed rows and write the new members table.
    Returns one row per changed key."""
    s = spec("members")
    new_table, report = writes.update_rows(members, changes, s, now)
    write_folder(new_table, f"{out_dir}/members")
    changed_keys = report.filter(F.col("changed")).select("member_id")
    revalidated = row_violations(new_table.join(changed_keys, "member_id", "left_semi"), s)
    write_folder(revalidated, f"{out_dir}/members_update_violations")
    return report


# --- deletes ---------------------------------------------------------------------------------

def withdraw_copies(copies: DataFrame, loans: DataFrame, reservations: DataFrame, out_dir: str) -> DataFrame:
    """Delete withdrawn and lost copies together with the holds that name them.

    A copy that any loan refers to is ``blocked`` and stays with its holds;
    each copy is judged on its own.  Writes the new ``copies`` and
    ``reservations`` and returns ``copy_id, outcome, loans, holds_deleted``
    for every copy that was to go.
    """
    checkpoint_dir(copies.sparkSession)
    leaving = copies.filter(label_in("status", ["withdrawn", "lost"]) & F.col("copy_id").isNotNull()).select(
        "copy_id").distinct()
    lent = loans.groupBy("copy_id").agg(F.count(F.lit(1)).alias("loans"))
    held = reservations.groupBy("copy_id").agg(F.count(F.lit(1)).alias("holds"))
    blocked = F.col("loans") > 0
    report = leaving.join(lent, "copy_id", "left").join(held, "copy_id", "left").fillna(0).select(
        "copy_id", F.when(blocked, "blocked").otherwise("deleted").alias("outcome"), "loans",
        F.when(blocked, 0).otherwise(F.col("holds")).cast("long").alias("holds_deleted")).checkpoint()
    gone = report.filter(F.col("outcome") == "deleted").select("copy_id")
    write_folder(copies.join(gone, "copy_id", "left_anti").select(*copies.columns), f"{out_dir}/copies")
    write_folder(reservations.join(gone, "copy_id", "left_anti").select(*reservations.columns), f"{out_dir}/reservations")
    return report


def delete_and_write(tables: Mapping[str, DataFrame], table: str, where: Column, out_dir: str
                     ) -> writes.DeleteResult:
    """Run :func:`shelfwise.operators.writes.delete_rows` and, unless a
    blocker exists, write every affected table to ``<out_dir>/<table>``."""
    res = writes.delete_rows(tables, table, where)
    blockers_path = f"{out_dir}/{table}_delete_blockers"
    write_folder(res.blockers, blockers_path)
    res.blockers = tables[table].sparkSession.read.parquet(blockers_path)
    if res.blockers.limit(1).count() == 0:
        for name in set(res.deleted) | set(res.nulled):
            write_folder(res.tables[name], f"{out_dir}/{name}")
    return res


def delete_members_restrict(tables: Mapping[str, DataFrame], where: Column, out_dir: str) -> DataFrame:
    """Delete members matching ``where`` unless anything references them;
    one row per (member_id, child_table) blocker."""
    res = delete_and_write(tables, "members", where, out_dir)
    return res.blockers.select(F.col("key").alias("member_id"), "child_table", "child_rows")


def delete_authors_cascade(tables: Mapping[str, DataFrame], where: Column, out_dir: str) -> DataFrame:
    """Delete authors matching ``where`` and, by cascade, their book credits."""
    spark = tables["authors"].sparkSession
    res = delete_and_write(tables, "authors", where, out_dir)
    rows = [(n, res.deleted.get(n, tables[n].limit(0))) for n in ("authors", "book_authors")]
    return _count_rows(spark, rows, "table_name", "rows_deleted")


def delete_fines_set_null(tables: Mapping[str, DataFrame], where: Column, out_dir: str) -> DataFrame:
    """Delete fines matching ``where``; payments that referenced them keep
    every value but their cleared ``fine_id``."""
    res = delete_and_write(tables, "fines", where, out_dir)
    fines = res.deleted["fines"].groupBy().agg(F.count(F.lit(1)).alias("rows_deleted")).select(
        F.lit("fines").alias("table_name"), "rows_deleted", F.lit(0).cast("long").alias("rows_nulled"))
    nulled = res.nulled.get("payments", tables["payments"].limit(0))
    pays = nulled.groupBy().agg(F.count(F.lit(1)).alias("rows_nulled")).select(
        F.lit("payments").alias("table_name"), F.lit(0).cast("long").alias("rows_deleted"), "rows_nulled")
    return fines.unionByName(pays)


# --- re-keying -------------------------------------------------------------------------------

def renumber_leaf_categories(tables: Mapping[str, DataFrame], offset: int, out_dir: str) -> DataFrame:
    """Give every leaf category (no category names it as parent) the key
    ``category_id + offset``; books follow.  Refused, with nothing written,
    on any collision.  Returns rows changed per table, or no rows."""
    spark = tables["categories"].sparkSession
    cats = tables["categories"]
    parents = cats.filter(F.col("parent_category_id").isNotNull()).select(
        F.col("parent_category_id").alias("category_id"))
    leaves = cats.select("category_id").filter(F.col("category_id").isNotNull()).distinct().join(
        parents, "category_id", "left_anti")
    mapping = leaves.select(F.col("category_id").alias("old_key"),
                            (F.col("category_id") + F.lit(offset)).alias("new_key"))
    res = writes.update_keys({"categories": cats, "books": tables["books"]}, "categories", mapping)
    coll_path = f"{out_dir}/categories_rekey_collisions"
    write_folder(res.collisions, coll_path)
    if spark.read.parquet(coll_path).limit(1).count() > 0:
        return spark.createDataFrame([], "table_name string, rows_changed long")
    for n in ("categories", "books"):
        write_folder(res.tables[n], f"{out_dir}/{n}")
    return _count_rows(spark, [(n, res.changed[n]) for n in ("categories", "books")], "table_name", "rows_changed")


# --- merging members -------------------------------------------------------------------------

def merge_duplicate_members(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Merge members entered more than once under one email.

    Of each group the smallest ``member_id`` stays, unchanged, and takes over
    the others' loans, holds, fines, payments and log entries.  Writes the six
    tables and returns one row per merged member, with the rows that changed
    hands.  Running it on its own output merges nothing.
    """
    checkpoint_dir(tables["members"].sparkSession)
    mapping = merging.same_value_groups(tables["members"], "member_id", "email").checkpoint()
    new, report = merging.merge_rows(tables, "members", mapping)
    for name, df in new.items():
        write_folder(df, f"{out_dir}/{name}")
    return report.select(F.col("old_key").alias("member_id"), F.col("new_key").alias("kept_id"), "loans", "reservations",
                         "fines", "payments", F.col("transaction_log").alias("log_rows"))


# --- audit trail -----------------------------------------------------------------------------

def audit_snapshot_changes(old: Mapping[str, DataFrame], new: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write an audit entry, with old and new values as JSON, for every row
    inserted, deleted or changed between two snapshots; see
    :func:`shelfwise.operators.snapshots.snapshot_changes`."""
    spark = next(iter(new.values())).sparkSession
    side_by_side(lambda name: write_folder(snapshots.snapshot_changes(old[name], new[name], spec(name)),
                                           f"{out_dir}/table={name}"), new)
    schema = ", ".join(f"{c} string" for c in ("entity", "entity_id", "action", "changed_columns", "old_values", "new_values"))
    return spark.read.schema(schema).parquet(*[f"{out_dir}/table={name}" for name in new]).drop("old_values", "new_values")


# --- merge -----------------------------------------------------------------------------------

def upsert_books(books: DataFrame, feed: DataFrame, now: dt.datetime, out_dir: str) -> DataFrame:
    """Merge a publisher feed (``source_book_id, isbn, title``) into books by
    exact ISBN; write the merged books and the rejected feed rows.  Returns
    one row per feed row: ``source_book_id, isbn, book_id, action``."""
    s = spec("books")
    actions, merged = writes.upsert_by_key(books, feed, s, "isbn", "source_book_id", ["title"], now,
                                           ["isbn", "source_book_id"])
    actions_path = f"{out_dir}/books_feed_actions"
    write_folder(actions.select("source_book_id", "isbn", "title", "book_id", "action"), actions_path)
    written = books.sparkSession.read.parquet(actions_path)
    write_folder(written.filter(F.col("action") == "rejected"), f"{out_dir}/books_feed_rejected")
    write_folder(merged, f"{out_dir}/books")
    return written.select("source_book_id", "isbn", "book_id", "action")


# --- nightly close -----------------------------------------------------------------------------

def nightly_close(loans: DataFrame, reservations: DataFrame, fines: DataFrame, as_of: dt.date,
                  daily_rate: Decimal, out_dir: str) -> DataFrame:
    """Mark overdue loans, expire lapsed holds and assess new late fines,
    writing all three tables under ``out_dir``.

    New fines get keys above the largest existing ``fine_id`` (in loan
    order), reason ``'late return'``, ``fine_date = as_of`` and status
    ``'unpaid'``.  Rerunning on the output with the same ``as_of`` changes
    nothing: marked loans are no longer ``active``, expired holds no longer
    waiting, and fined loans already have a fine.
    """
    spark = loans.sparkSession
    new_loans = lending.mark_overdue(loans, as_of)
    new_holds = lending.expire_reservations(reservations, as_of)
    fresh = lending.assess_fines(loans, fines, as_of, daily_rate)
    h = fines.agg(F.max("fine_id")).first()[0] or 0
    numbered = number_rows(fresh, [], [F.col("loan_id").asc()], "_seq")
    new_fines = numbered.select(
        (F.lit(h) + F.col("_seq")).alias("fine_id"), "member_id", "loan_id",
        F.col("amount").cast("decimal(10,2)").alias("amount"), F.lit("late return").alias("reason"),
        F.lit(as_of).alias("fine_date"), F.lit(None).cast("date").alias("paid_date"),
        F.lit("unpaid").alias("status"))
    write_folder(new_loans, f"{out_dir}/loans")
    write_folder(new_holds, f"{out_dir}/reservations")
    added_path = f"{out_dir}/fines_added"
    write_folder(new_fines, added_path)
    added = spark.read.parquet(added_path)
    write_folder(fines.unionByName(added.select(*fines.columns)), f"{out_dir}/fines")

    late = label_is("status", "active") & (F.col("due_date") < F.lit(as_of))
    lapsed = label_is("status", "active") & (F.col("expiry_date") < F.lit(as_of))
    none_l = F.lit(None).cast("long")
    none_d = F.lit(None).cast("decimal(20,2)")
    parts = [
        loans.filter(late).groupBy().agg(F.count(F.lit(1)).alias("a")).select(
            F.col("a").alias("lm"), none_l.alias("he"), none_l.alias("fc"), none_d.alias("fa")),
        reservations.filter(lapsed).groupBy().agg(F.count(F.lit(1)).alias("a")).select(
            none_l.alias("lm"), F.col("a").alias("he"), none_l.alias("fc"), none_d.alias("fa")),
        added.groupBy().agg(F.count(F.lit(1)).alias("a"), F.sum("amount").alias("s")).select(
            none_l.alias("lm"), none_l.alias("he"), F.col("a").alias("fc"),
            F.coalesce(F.col("s"), F.lit(0)).cast("decimal(20,2)").alias("fa")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.groupBy().agg(
        F.max("lm").alias("loans_marked"), F.max("he").alias("holds_expired"),
        F.max("fc").alias("fines_created"), F.max("fa").alias("fines_amount"))


# Reference SQL (DuckDB dialect) for the jobs' reports with their standard
# parameters; tests compare the jobs with it.

MERGE_DUPLICATE_MEMBERS_SQL = """
WITH g AS (SELECT member_id, min(member_id) OVER (PARTITION BY lower(strip_accents(rtrim(email)))) AS kept_id
           FROM members WHERE trim(email) <> '')
SELECT member_id, kept_id,
       (SELECT count(*) FROM loans x WHERE x.member_id = g.member_id) AS loans,
       (SELECT count(*) FROM reservations x WHERE x.member_id = g.member_id) AS reservations,
       (SELECT count(*) FROM fines x WHERE x.member_id = g.member_id) AS fines,
       (SELECT count(*) FROM payments x WHERE x.member_id = g.member_id) AS payments,
       (SELECT count(*) FROM transaction_log x WHERE x.member_id = g.member_id) AS log_rows
FROM g WHERE member_id > kept_id
"""

REBUILD_INVENTORY_COUNTS_SQL = """
WITH o AS (SELECT book_id, count(*) AS n FROM loans WHERE return_date IS NULL GROUP BY book_id),
b AS (SELECT book_id, available_copies AS old,
             CAST(CASE WHEN total_copies IS NULL THEN NULL
                       ELSE greatest(total_copies - coalesce(o.n, 0), 0) END AS INTEGER) AS new
      FROM books LEFT JOIN o USING (book_id))
SELECT book_id, new AS available_copies, new IS DISTINCT FROM old AS changed FROM b
"""

DELETE_MEMBERS_RESTRICT_SQL = """
WITH req AS (SELECT member_id FROM members
             WHERE lower(rtrim(status)) = 'expired' AND registration_date < DATE '2015-01-01'),
refs AS (
  SELECT member_id, 'loans' AS child_table FROM loans
  UNION ALL SELECT member_id, 'reservations' FROM reservations
  UNION ALL SELECT member_id, 'fines' FROM fines
  UNION ALL SELECT member_id, 'payments' FROM payments
  UNION ALL SELECT member_id, 'transaction_log' FROM transaction_log)
SELECT member_id, child_table, count(*) AS child_rows FROM refs
WHERE member_id IN (SELECT member_id FROM req) GROUP BY 1, 2
"""

DELETE_AUTHORS_CASCADE_SQL = """
WITH req AS (SELECT author_id FROM authors WHERE birth_date IS NULL AND nationality IS NULL)
SELECT 'authors' AS table_name, (SELECT count(*) FROM authors WHERE author_id IN (SELECT author_id FROM req))
       AS rows_deleted
UNION ALL
SELECT 'book_authors', (SELECT count(*) FROM book_authors WHERE author_id IN (SELECT author_id FROM req))
"""

DELETE_FINES_SET_NULL_SQL = """
WITH req AS (SELECT fine_id FROM fines WHERE lower(rtrim(status)) = 'waived')
SELECT 'fines' AS table_name, (SELECT count(*) FROM fines WHERE fine_id IN (SELECT fine_id FROM req))
       AS rows_deleted, CAST(0 AS BIGINT) AS rows_nulled
UNION ALL
SELECT 'payments', 0, (SELECT count(*) FROM payments WHERE fine_id IN (SELECT fine_id FROM req))
"""

REKEY_CATEGORIES_SQL = """
WITH leaves AS (SELECT DISTINCT category_id FROM categories WHERE category_id IS NOT NULL
                AND category_id NOT IN (SELECT parent_category_id FROM categories
                                        WHERE parent_category_id IS NOT NULL)),
clash AS (SELECT 1 FROM leaves l JOIN categories c ON c.category_id = l.category_id + 10000
          WHERE c.category_id NOT IN (SELECT category_id FROM leaves))
SELECT * FROM (
  SELECT 'categories' AS table_name,
         (SELECT count(*) FROM categories WHERE category_id IN (SELECT category_id FROM leaves)) AS rows_changed
  UNION ALL
  SELECT 'books', (SELECT count(*) FROM books WHERE category_id IN (SELECT category_id FROM leaves)))
WHERE NOT EXISTS (SELECT * FROM clash)
"""

NIGHTLY_CLOSE_SQL = """
WITH fresh AS (
  SELECT (coalesce(return_date, DATE '2025-01-01') - due_date) * 0.25 AS amount FROM loans
  WHERE coalesce(lower(rtrim(status)), '') <> 'lost' AND coalesce(return_date, DATE '2025-01-01') > due_date
    AND loan_id NOT IN (SELECT loan_id FROM fines WHERE loan_id IS NOT NULL))
SELECT (SELECT count(*) FROM loans WHERE lower(rtrim(status)) = 'active' AND due_date < DATE '2025-01-01')
         AS loans_marked,
       (SELECT count(*) FROM reservations WHERE lower(rtrim(status)) = 'active'
          AND expiry_date < DATE '2025-01-01') AS holds_expired,
       (SELECT count(*) FROM fresh) AS fines_created,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) FROM fresh) AS fines_amount
"""

PUBLISH_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {lv} AS load_order, count(*) AS row_count FROM {t}"
    for t, lv in [("categories", 1), ("staff", 1), ("members", 1), ("authors", 1), ("books", 2),
                  ("book_authors", 3), ("copies", 3), ("loans", 4), ("reservations", 4), ("fines", 5),
                  ("payments", 6), ("transaction_log", 3)]
)

def _row_rule_failure_sql() -> dict[str, str]:
    """Per table, a DuckDB boolean that is true when a row breaks a row rule."""
    from shelfwise.operators import checks as c

    conds: dict[str, list[str]] = {}
    for t, _, cols in c._REQUIRED:
        conds.setdefault(t, []).extend(f"{col} IS NULL" for col in cols)
    for t, _, col, labels in c._ENUMS:
        conds.setdefault(t, []).append(
            f"({col} IS NOT NULL AND lower(strip_accents(rtrim({col}))) NOT IN ({labels}))")
    for t, _, col, n in c._LENGTHS:
        conds.setdefault(t, []).append(f"coalesce(length({col}) > {n}, false)")
    conds["books"].append("coalesce(NOT (available_copies >= 0), false)")
    conds["loans"].append("coalesce(NOT (return_date IS NOT NULL OR renewal_count >= 0), false)")
    conds["fines"].append("coalesce(NOT (amount > 0), false)")
    conds["payments"].append("coalesce(NOT (amount_cents > 0), false)")
    conds["payments"].append("coalesce(NOT (method IN ('cash', 'card', 'online')), false)")
    conds["transaction_log"].append("(details IS NOT NULL AND NOT coalesce(json_valid(details), false))")
    return {t: " OR ".join(v) for t, v in conds.items()}


LOAD_SNAPSHOT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({cond})) AS rows_accepted,
               count(*) FILTER (WHERE {cond}) AS rows_quarantined FROM {t}"""
    for t, cond in _row_rule_failure_sql().items()
)

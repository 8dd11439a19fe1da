"""Moving the library into the small lending schema."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import label, person_name
from shelfwise.model import CURRENT_TIMESTAMP
from shelfwise.plans.loading import keep_valid_rows
from shelfwise.small_model import SMALL_TABLES

# Labels here and there.  The small schema has no word for a lost copy: such
# loans don't fit and are put aside.
LOAN_STATUSES = {"active": "on_loan", "returned": "returned", "overdue": "overdue"}
RESERVATION_STATUSES = {"active": "pending", "fulfilled": "completed", "cancelled": "cancelled", "expired": "cancelled"}
NO_PASSWORD = "!"   # no password has this hash; users set one at their first login


def _relabelled(column: str, labels: dict[str, str]) -> Column:
    """The small schema's label; others stay as they are, for the rules to judge."""
    out = F.col(column)
    for old, new in labels.items():
        out = F.when(label(column) == old, F.lit(new)).otherwise(out)
    return out


def _instant(day: str) -> Column:
    """Midnight UTC of a date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def _first_authors(book_authors: DataFrame, authors: DataFrame) -> DataFrame:
    """One author per book: the first primary one, else the first of any role."""
    primary = F.coalesce(label("author_role") == "primary", F.lit(False))
    links = book_authors.join(authors.select("author_id", person_name("first_name", "last_name").alias("author")), "author_id")
    return links.groupBy("book_id").agg(F.min(F.struct((~primary).alias("p"), "author_id", "author")).alias("a")).select(
        "book_id", F.col("a.author").alias("author"))


def small_schema_rows(t: Mapping[str, DataFrame], now: dt.datetime) -> dict[str, DataFrame]:
    """The four tables of the small schema, not yet judged by its rules.
    Required values that are missing take the schema's defaults."""
    books = t["books"].join(_first_authors(t["book_authors"], t["authors"]), "book_id", "left").join(
        t["categories"].select("category_id", F.col("category_name").alias("genre")).dropDuplicates(["category_id"]),
        "category_id", "left").withColumn("publication_year", F.year("publication_date"))
    users = t["members"].select(
        F.col("member_id").alias("user_id"), F.concat(F.lit("member-"), F.col("member_id")).alias("username"),
        F.lit(NO_PASSWORD).alias("password_hash"), person_name("first_name", "last_name").alias("full_name"), "email",
        F.col("phone").alias("phone_number"), "address", F.col("registration_date").alias("join_date"))
    # Without a status the return date tells whether a loan is open.
    status = F.coalesce(_relabelled("status", LOAN_STATUSES), F.when(F.col("return_date").isNotNull(), "returned"))
    loans = t["loans"].select("loan_id", "book_id", F.col("member_id").alias("user_id"), _instant("loan_date").alias("loan_date"),
                              _instant("due_date").alias("due_date"), _instant("return_date").alias("return_date"), status.alias("status"))
    holds = t["reservations"].select("reservation_id", "book_id", F.col("member_id").alias("user_id"), "reservation_date",
                                     _relabelled("status", RESERVATION_STATUSES).alias("status"))
    out = {}
    for name, df in {"books": books, "users": users, "loans": loans, "reservations": holds}.items():
        columns = []
        for c in SMALL_TABLES[name].columns:
            default = F.lit(now if c.default == CURRENT_TIMESTAMP else c.default).cast(c.dtype)
            value = F.col(c.name).cast(c.dtype)
            columns.append((F.coalesce(value, default) if c.required and c.default is not None else value).alias(c.name))
        out[name] = df.select(*columns)
    return out


def migrate_to_small_schema(tables: Mapping[str, DataFrame], now: dt.datetime, out_dir: str) -> DataFrame:
    """Convert books, members, loans and holds into the small lending schema.

    Its labels, defaults, limits, unique columns and references hold in the
    tables written to ``<out_dir>/<table>``; rows that do not fit go to
    ``<out_dir>/rejected/<table>``.  Returns ``table_name, row_key, reason`` for
    these, as :func:`shelfwise.plans.loading.keep_valid_rows` does.
    """
    return keep_valid_rows(small_schema_rows(tables, now), SMALL_TABLES, out_dir)[1]

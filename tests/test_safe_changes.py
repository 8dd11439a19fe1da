"""Hand-made cases with known answers: JSON texts, merges, refused changes,
withdrawn copies, renewals and breadcrumbs.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import rows
from shelfwise.functions.columns import json_is_valid
from shelfwise.model import TABLES, spec
from shelfwise.operators import approx, hierarchy, lending, lookups, writes
from shelfwise.plans import maintenance
from test_operators import df

NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def test_json_is_one_value_and_nothing_else(spark):
    # Deliberately malformed texts among valid ones.
    texts = {'{"a":1}': True, ' \t\n{"a":1}\n': True, '{"a":1} x': False, '{"a":1}]': False, '"x" "y"': False,
             '"x","y"': False, '{"a":1': False, "": False, " ": False, "null": True, "7": True, "[]": True,
             """{"a":"it's","a":2}""": True, "{'a':1}": False, "[1,2]": True, "1,2": False, '{"a":01}': False}
    table = spark.createDataFrame(list(texts.items()) + [(None, None)], "t string, want boolean")
    wrong = table.filter(~json_is_valid("t").eqNullSafe(F.col("want")))
    assert rows(wrong) == []


def test_payload_of_odd_texts(spark):
    log = df(spark, "transaction_log", [(1, '{"loan_id":7}] x'), (2, '\n\t{"loan_id":7}'),
                                        (3, """{"loan_id":7,"channel":"it's","loan_id":8}""")], ["log_id", "details"])
    assert rows(lookups.log_payload(log, {"loan_id": "bigint"})) == [(1, None), (2, 7), (3, 8)]


def test_hot_book_is_found_among_many_replays(spark):
    entries = [(i, 1 if i < 12 else 100 + i) for i in range(1000)] + [(999, 1099)] * 2500
    log = df(spark, "transaction_log", entries, ["log_id", "book_id"])
    assert rows(approx.hot_books_approx(log)) == [(1, 12.0)]


def test_feed_with_a_repeated_isbn_changes_nothing(spark):
    books = df(spark, "books", [(1, "1", "a"), (2, "2", "b")], ["book_id", "isbn", "title"])
    books = writes.apply_defaults(books, spec("books"), NOW)
    feed = spark.createDataFrame([(1, "1", "A"), (2, "1", "AA"), (3, "2", "B"), (4, "3", "c")],
                                 "source long, isbn string, title string")
    actions, merged = writes.upsert_by_key(books, feed, spec("books"), "isbn", "source", ["title"], NOW, ["isbn"])
    assert rows(actions.select("source", "action")) == [(1, "rejected"), (2, "rejected"), (3, "update"), (4, "insert")]
    assert rows(merged.select("book_id", "isbn", "title")) == [(1, "1", "a"), (2, "2", "B"), (3, "3", "c")]


def test_update_refuses_repeated_keys_and_keeps_a_given_stamp(spark):
    members = df(spark, "members", [(1, "0", NOW)], ["member_id", "phone", "updated_at"])
    given = dt.datetime(2020, 5, 5, tzinfo=dt.timezone.utc)
    changes = df(spark, "members", [(1, "1", given)], ["member_id", "phone", "updated_at"])
    new, _ = writes.update_rows(members, changes, spec("members"), NOW)
    assert rows(new.select("phone", F.year("updated_at"))) == [("1", 2020)]
    with pytest.raises(ValueError):
        writes.update_rows(members, changes.unionAll(changes), spec("members"), NOW)


def test_refused_delete_returns_the_inputs(spark):
    tables = {"members": df(spark, "members", [(1,), (2,)], ["member_id"]),
              "loans": df(spark, "loans", [(1, 1)], ["loan_id", "member_id"])}
    done = writes.delete_rows(tables, "members", F.lit(True))
    assert rows(done.blockers) == [("members", 1, "loans", 1)]
    assert rows(done.tables["members"]) == [(1,), (2,)]


def test_labels_with_accents_are_not_inserted(spark):
    batch = df(spark, "members", [(1, "áctive"), (2, "ACTIVE "), (3, None)], ["member_id", "status"])
    batch = writes.apply_defaults(batch, spec("members"), NOW)
    failed = writes.failed_rules(spec("members"), ("enum",), accents_matter=True)
    assert rows(batch.select("member_id", F.size(failed))) == [(1, 1), (2, 0), (3, 0)]


def test_empty_tables_load(spark):
    empty = {n: spark.createDataFrame([], TABLES[n].struct()) for n in ("members", "books")}
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert rows(maintenance.load_snapshot(empty, folder)) == [("books", 0, 0, 0), ("members", 0, 0, 0)]


def test_holds_keep_large_ids(spark):
    big = 2**53 + 1
    holds = df(spark, "reservations", [(big, 1, None, "active", NOW), (big + 2, 1, big + 4, "active", NOW)],
               ["reservation_id", "book_id", "copy_id", "status", "reservation_date"])
    copies = df(spark, "copies", [(big + 2, 1), (big + 4, 1)], ["copy_id", "book_id"])
    loans = df(spark, "loans", [], ["loan_id", "copy_id", "return_date"])
    assert rows(lending.allocate_holds(writes.apply_defaults(holds, spec("reservations"), NOW), copies, loans)) == [
        (big, big + 2), (big + 2, big + 4)]


def test_withdrawn_copies_take_their_holds_along(spark):
    copies = df(spark, "copies", [(1, "Lost "), (2, "withdrawn"), (3, "available"), (4, None)], ["copy_id", "status"])
    loans = df(spark, "loans", [(1, 2), (2, 2), (3, None)], ["loan_id", "copy_id"])
    holds = df(spark, "reservations", [(1, 1), (2, 1), (3, 2), (4, None)], ["reservation_id", "copy_id"])
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert rows(maintenance.withdraw_copies(copies, loans, holds, folder)) == [(1, "deleted", 0, 2), (2, "blocked", 2, 0)]
    assert rows(spark.read.parquet(f"{folder}/copies").select("copy_id")) == [(2,), (3,), (4,)]
    assert rows(spark.read.parquet(f"{folder}/reservations").select("reservation_id")) == [(3,), (4,)]


def test_renewals_per_loan_and_member(spark):
    log = df(spark, "transaction_log",
             [(1, "renewal", 1, '{"loan_id":5}'), (1, "renewal", 1, '{"loan_id":5}'), (2, "Renewal ", 1, '{"loan_id":5}'),
              (3, "renewal", 1, None), (4, "renewal", None, '{"loan_id":5}'), (5, "loan", 1, '{"loan_id":5}')],
             ["log_id", "transaction_type", "member_id", "details"]).withColumn("transaction_date", F.lit(NOW))
    got = lookups.loan_renewal_patterns(log).drop("last_renewal")
    assert rows(got) == [(1, 5, 2, 3, 1), (1, None, 1, 3, 1)]


def test_breadcrumbs_flag_missing_parents(spark):
    cats = df(spark, "categories", [(1, "a", None), (2, "b", 1), (3, "c", 99), (4, "d", 3), (5, "e", 6), (6, "f", 5)],
              ["category_id", "category_name", "parent_category_id"])
    assert rows(hierarchy.category_paths_with_missing_parents(cats)) == [
        (1, "a", 0, None, None), (2, "a > b", 1, None, None), (3, "c", 0, 3, 99), (4, "c > d", 1, 3, 99),
        (5, None, None, None, None), (6, None, None, None, None)]

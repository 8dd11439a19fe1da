"""Text exports, rows that fit a database, merged members, audit entries and
streamed inserts, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import rows
from shelfwise.model import CATEGORIES, TABLES, spec
from shelfwise.operators import circulation, snapshots
from shelfwise.operators.checks import violation_counts
from shelfwise.plans import loading, maintenance, runs
from shelfwise.small_model import SMALL_TABLES
from shelfwise.sources import text_exports
from shelfwise.sources.tables import Tables, read_table
from shelfwise.streaming import catalogue_stream


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def table(spark, name: str, *values: dict):
    """A table of which only some columns matter."""
    s = spec(name)
    return spark.createDataFrame([tuple(v.get(c) for c in s.column_names) for v in values], s.struct())


# --- text exports --------------------------------------------------------------------------------

def test_exported_text_comes_back_unchanged(spark):
    odd = ["", " ", "a\tb", "a\nb", "a\r\nb", "\\", "\\n", "\\\\n", "\\N", "N", '"quoted", with comma', "é 日本  ", "\\\t\\", None]
    when = dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    df = table(spark, "members", *[{"member_id": i, "first_name": v, "address": v, "created_at": when, "registration_date": dt.date(2024, 2, 29)}
                                   for i, v in enumerate(odd)])
    path = folder()
    text_exports.write_text_export(df, f"{path}/members")
    typed, rejected = text_exports.load_text_export(spark, spec("members"), f"{path}/members")
    assert rejected.count() == 0
    assert rows(typed) == rows(df)


@pytest.mark.parametrize("kind,good,bad", [
    ("decimal(10,2)", ["1.23", "-0.5", "12345678.00", "1.2300", "7"], ["1.239", "123456789.00", "1,2", " 1", "1e2", "", "NaN"]),
    ("date", ["2024-02-29"], ["2024-02", "2024-02-30", "2024-2-3", "2024-02-03 ", "20240203", "today", "2024-02-03\n"]),
    ("int", ["2147483647", "-1"], ["2147483648", "1.0", "1 ", "", "0x1"]),
    ("timestamp", ["2024-01-01T00:00:00Z", "2024-01-01 00:00:00.123456+02:00"], ["2024-01-01", "2024-01-01T25:00:00Z", "unknown", "2024-01-01T00:00:00.1234567Z"])])
def test_only_text_that_says_the_same_converts(spark, kind, good, bad):
    dtype = spark.sql(f"SELECT CAST(NULL AS {kind}) AS x").schema["x"].dataType
    df = spark.createDataFrame([(v,) for v in good + bad], "v string")
    done = {r.v: r.x for r in df.select("v", text_exports.exact_cast(F.col("v"), dtype).alias("x")).collect()}
    assert [v for v in good + bad if done[v] is not None] == good


def test_rows_with_bad_values_are_put_aside_whole(spark):
    path, fines = folder(), [["1", "5", "\\N", "1.239", "late", "2024-02", "\\N", "paid"], ["2", "5", "\\N", "1.23", "late", "2024-02-01", "\\N", "paid"],
                             ["3", "5"]]
    spark.createDataFrame([("\t".join(f),) for f in fines], "v string").write.text(f"{path}/in/fines")
    report = loading.load_text_exports(spark, f"{path}/in", f"{path}/out", ["fines"])
    assert rows(report) == sorted([("fines", "amount", "1", "1.239"), ("fines", "fine_date", "1", "2024-02"), ("fines", None, "3", "3\t5")], key=repr)
    assert [(r.fine_id, r.amount) for r in spark.read.parquet(f"{path}/out/fines").collect()] == [(2, Decimal("1.23"))]
    assert {r.value for r in spark.read.text(f"{path}/out/rejected/fines").collect()} == {"\t".join(fines[0]), "\t".join(fines[2])}


# --- rows that a database accepts ----------------------------------------------------------------

def plain_selection(tables: dict[str, list[dict]]) -> dict[str, set]:
    """Kept (table, key) pairs, rows judged one by one and references until nothing changes."""
    kept: dict[str, list[dict]] = {}
    for name, values in tables.items():
        s, taken = spec(name), set()
        kept[name] = []
        for v in sorted(values, key=lambda v: v[s.key[0]]):
            own = {("key", v[s.key[0]])} | {(c, v.get(c)) for c in s.unique if v.get(c) is not None}
            own |= {(c, v[c].lower().rstrip()) for c in s.unique_ci if v.get(c) is not None}
            if not own & taken:
                taken |= own
                kept[name].append(v)
    while True:
        before = sum(map(len, kept.values()))
        for name, values in kept.items():
            for fk in spec(name).foreign_keys:
                there = {p[fk.parent_column] for p in kept.get(fk.parent, [])}
                kept[name] = [v for v in kept[name] if v.get(fk.column) is None or v[fk.column] in there]
        if before == sum(map(len, kept.values())):
            return {n: {v[spec(n).key[0]] for v in values} for n, values in kept.items()}


def test_kept_rows_equal_judging_row_by_row(spark):
    rng, day = random.Random(5), dt.date(2024, 1, 1)
    cats = [{"category_id": i, "category_name": f"c{rng.randrange(60)}" + " " * (i % 2), "parent_category_id": rng.choice([None, rng.randrange(50)])}
            for i in range(45)]
    cats += [{"category_id": 100 + i, "category_name": f"x{i}", "parent_category_id": 101 + i} for i in range(20)]   # ends at a missing one
    cats += [{"category_id": 200, "category_name": "y", "parent_category_id": 201}, {"category_id": 201, "category_name": "z", "parent_category_id": 200}]
    staff = [{"staff_id": i, "employee_id": f"e{rng.randrange(25)}", "first_name": "a", "last_name": "b", "email": f"M{rng.randrange(25)}".swapcase() if i % 2
              else f"m{rng.randrange(25)}", "role": "admin", "hire_date": day} for i in range(40)]
    books = [{"book_id": i, "title": "t", "isbn": rng.choice([None, str(rng.randrange(40))]), "category_id": rng.choice([None, *range(60), 105, 200])} for i in range(60)]
    made = {"categories": cats, "staff": staff, "books": books}
    kept, rejected = loading.keep_valid_rows({n: table(spark, n, *v) for n, v in made.items()}, {n: spec(n) for n in made}, folder())
    assert {n: {r[0] for r in df.collect()} for n, df in kept.items()} == plain_selection(made)
    assert rejected.count() == sum(map(len, made.values())) - sum(df.count() for df in kept.values())


def test_rejection_spreads_and_kept_rows_break_no_rule(spark, sf001):
    tables = Tables(spark, sf001)
    out = folder()
    rejected = loading.prepare_database_load(tables, out)
    kept = {n: spark.read.schema(tables[n].schema).parquet(f"{out}/{n}") for n in TABLES}
    assert violation_counts(kept).count() == 0
    assert rejected.count() == sum(tables[n].count() - kept[n].count() for n in TABLES)
    assert rejected.filter("reason = 'reference' AND table_name = 'payments'").count() > 0


def test_the_small_schema_holds(spark, sf001):
    runs.migrate_to_small_schema(spark, sf001)
    out = spark.conf.get("spark.shelfwise.output.dir") + "/small_schema"
    made = {n: spark.read.parquet(f"{out}/{n}") for n in SMALL_TABLES}
    assert {n: df.columns for n, df in made.items()} == {n: s.column_names for n, s in SMALL_TABLES.items()}
    assert {r[0] for r in made["loans"].select("status").distinct().collect()} == {"on_loan", "returned", "overdue"}
    assert made["users"].filter("length(address) > 255 OR username IS NULL").count() == 0
    assert made["loans"].join(made["users"], "user_id", "left_anti").count() == 0
    old = read_table(spark, sf001, "loans").select("loan_id", F.col("loan_date").alias("d"))
    assert made["loans"].join(old, "loan_id").filter(F.to_date("loan_date") != F.col("d")).count() == 0


# --- merging, auditing, inserting ----------------------------------------------------------------

def test_merged_members_take_over_and_stay_merged(spark):
    emails = {1: "Ann@x.org", 2: "ann@X.org ", 3: "ANN@x.org", 4: None, 5: " ", 6: "", 7: "bob@x.org", 8: None}
    t = {n: table(spark, n) for n in ("fines", "payments", "transaction_log", "reservations")}
    t["members"] = table(spark, "members", *[{"member_id": k, "email": v} for k, v in emails.items()])
    t["loans"] = table(spark, "loans", *[{"loan_id": i, "member_id": m} for i, m in enumerate([1, 2, 2, 3, 7, 99, None])])
    out = folder()
    report = maintenance.merge_duplicate_members(t, out)
    assert rows(report) == [(2, 1, 2, 0, 0, 0, 0), (3, 1, 1, 0, 0, 0, 0)]
    new = {n: spark.read.schema(spec(n).struct()).parquet(f"{out}/{n}") for n in t}
    assert sorted((r.loan_id, r.member_id) for r in new["loans"].collect()) == [(0, 1), (1, 1), (2, 1), (3, 1), (4, 7), (5, 99), (6, None)]
    assert sorted(r.member_id for r in new["members"].collect()) == [1, 4, 5, 6, 7, 8]
    assert maintenance.merge_duplicate_members(new, folder()).count() == 0


def test_audit_entries_of_changed_rows(spark):
    def made(*values):
        return spark.createDataFrame(list(values), CATEGORIES.struct())

    old = made((1, "a", None, None), (1, "a", None, None), (2, "b", "x", 1), (3, "c", None, 5), (4, "d", "e", None))
    new = made((1, "a", None, None), (2, "B", None, 1), (3, "c", "5", None), (5, "f", None, None), (5, "f", None, None))
    got = {r.entity_id: r for r in snapshots.snapshot_changes(old, new, CATEGORIES).collect()}
    assert {k: (r.action, r.changed_columns) for k, r in got.items()} == {
        "2": ("UPDATE", "category_name,description"), "3": ("UPDATE", "description,parent_category_id"), "4": ("DELETE", None), "5": ("INSERT", None)}
    assert json.loads(got["2"].old_values) == {"category_id": 2, "category_name": "b", "description": "x", "parent_category_id": 1}
    assert got["5"].old_values is None and json.loads(got["5"].new_values)["description"] is None


@pytest.mark.parametrize("cuts", [(), (7,), (3, 4, 12)])
def test_any_split_of_a_stream_inserts_the_same_rows(spark, cuts):
    isbns = ["a", None, "b", "a", "c" * 14, "d", "b", "d", None, "e", "a", "e"]
    books = [{"book_id": i, "title": None if i == 0 else "t", "isbn": v, "category_id": 9 if i == 5 else 1} for i, v in enumerate(isbns)]
    cats, out = table(spark, "categories", {"category_id": 1, "category_name": "x"}), folder()
    edges = [0, *cuts, len(books)]
    batches = [books[a:b] for a, b in itertools.pairwise(edges)] + [books[2:6]]
    for i, batch in enumerate(batches):
        for _ in range(1 + i % 2):   # some batches are delivered twice
            catalogue_stream.insert_batch(table(spark, "books", *batch), i, spec("books"), {"categories": cats}, out)
    got = {r.book_id: r.reason for r in catalogue_stream.read_outcomes(spark, spec("books"), out).collect()}
    assert got == {0: "row_rule", 1: None, 2: None, 3: None, 4: "row_rule", 5: "reference", 6: "unique", 7: None, 8: None, 9: None, 10: "unique", 11: "unique"}
    assert catalogue_stream.read_outcomes(spark, spec("books"), out).count() == len(books)


def test_streams_read_only_new_files_and_start_over_when_one_is_replaced(spark, sf001):
    pay, path = read_table(spark, sf001, "payments"), folder()
    source = f"{path}/payments.parquet"
    pay.filter("payment_id % 3 = 0").coalesce(1).write.parquet(source)
    runs.stream_payment_totals(spark, path)
    pay.filter("payment_id % 3 = 1").coalesce(1).write.mode("append").parquet(source)
    paid = runs.stream_payment_totals(spark, path)
    result = paid.inputFiles()
    assert {f.split("/batch_id=")[1][0] for f in result} == {"0", "1"}
    want = pay.filter("payment_id % 3 < 2 AND fine_id IS NOT NULL").groupBy("fine_id").agg(F.sum("amount_cents"))
    assert rows(paid.select("fine_id", "paid_cents")) == rows(want)
    pay.filter("payment_id % 3 = 2").write.mode("overwrite").parquet(source)
    assert rows(runs.stream_payment_totals(spark, path).select("fine_id", "paid_cents")) == rows(
        pay.filter("payment_id % 3 = 2 AND fine_id IS NOT NULL").groupBy("fine_id").agg(F.sum("amount_cents")))


# --- loan history --------------------------------------------------------------------------------

def test_busy_members_are_paired_completely(spark):
    rng = random.Random(3)
    loans = {(m, b) for m in range(30) for b in rng.sample(range(60), 5)} | {(99, b) for b in range(60)}
    df = table(spark, "loans", *[{"member_id": m, "book_id": b} for m, b in loans] * 2)
    want = []
    for a in range(60):
        who = {m for m, b in loans if b == a}
        shared = sorted((-len(who & {m for m, x in loans if x == b}), b) for b in range(60) if b != a)
        want += [(a, n + 1, b, -s) for n, (s, b) in enumerate(x for x in shared[:5] if x[0])]
    for busy in (1000, 7):
        assert rows(circulation.also_borrowed(df, busy=busy)) == sorted(want, key=repr)


def test_log_without_replays(spark, sf001):
    log = read_table(spark, sf001, "transaction_log")
    assert rows(runs.dedup_transaction_log(spark, sf001)) == rows(log.distinct())


def test_written_tables_have_no_extra_columns(spark, sf001):
    out = spark.conf.get("spark.shelfwise.output.dir")
    runs.load_snapshot(spark, sf001)
    assert spark.read.parquet(f"{out}/snapshot/loans/accepted").columns == spec("loans").column_names
    runs.rebuild_inventory_counts(spark, sf001)
    assert spark.read.parquet(f"{out}/inventory/books").columns == spec("books").column_names


def test_lines_of_an_export_are_split_once(spark, tmp_path):
    (tmp_path / "fines.txt").write_text("x\n")
    for df in text_exports.load_text_export(spark, spec("fines"), str(tmp_path)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(value#") == 1

"""Hand-built cases for quirks, skew, cycles and sequential semantics.

Every table here is made up for the test; each result is checked against a
brute-force computation in plain Python or against the stated rule.
"""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import rows
from shelfwise.functions.sequence import number_rows
from shelfwise.model import spec
from shelfwise.operators import approx, hierarchy, lending, lookups, similarity, writes

D = dt.date


def df(spark, table, data, cols=None):
    s = spec(table)
    names = cols or s.column_names
    fields = [f for f in s.struct().fields if f.name in names]
    order = {n: i for i, n in enumerate(names)}
    from pyspark.sql.types import StructType
    schema = StructType(sorted(fields, key=lambda f: order[f.name]))
    return spark.createDataFrame(data, schema)


# --- reports ---------------------------------------------------------------------------


# --- numbering ---------------------------------------------------------------------------

def test_number_rows_matches_row_number_under_skew(spark):
    random.seed(7)
    data = [(1 if i % 3 else random.randint(2, 40), random.choice([None, 1, 2, 3]), i) for i in range(3000)]
    data += [(None, 1, 5000 + i) for i in range(5)]
    d = spark.createDataFrame(data, "g long, p int, id long")
    got = number_rows(d, ["g"], [F.col("p").asc_nulls_last(), F.col("id").asc()], "n", partitions=16)
    want = {}
    for g, grp in itertools.groupby(sorted(data, key=lambda r: (str(r[0]), r[1] is None, r[1] or 0, r[2])),
                                    key=lambda r: r[0]):
        for i, r in enumerate(grp, 1):
            want[r[2]] = i
    assert {r["id"]: r["n"] for r in got.collect()} == want


def test_reservation_queue_one_sequence_for_a_hot_book(spark):
    data = [(i, 1 if i % 2 else i % 7, i % 11, None if i % 5 == 0 else i % 3, "active" if i % 13 else "Cancelled")
            for i in range(1, 2001)]
    res = df(spark, "reservations", data, ["reservation_id", "book_id", "member_id", "priority_order", "status"])
    res = res.withColumn("reservation_date", F.lit(None).cast("timestamp")).withColumn("copy_id", F.lit(None).cast("long"))
    got = lending.reservation_queue(res).filter(F.col("book_id") == 1).orderBy("queue_position")
    ids = [r["reservation_id"] for r in got.collect()]
    expect = sorted([r for r in data if r[1] == 1 and r[4] == "active"],
                    key=lambda r: (r[3] is None, r[3] or 0, r[0]))
    assert ids == [r[0] for r in expect]


# --- hierarchy -------------------------------------------------------------------------------

def _walk(parents, c):
    seen, out, d = {c}, {c: 0}, 0
    cur = c
    while True:
        p = parents.get(cur)
        if p is None or p not in parents:
            return out, False
        if p in seen:
            return out, True
        d += 1
        out[p] = d
        seen.add(p)
        cur = p


def test_closure_with_cycles_missing_parents_and_a_deep_chain(spark):
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 4, 7: 999, 8: 7, 9: 9}
    for i in range(100, 230):
        parents[i] = i - 1 if i > 100 else 3
    data = [(c, f"n{c}", None, p) for c, p in parents.items()]
    cats = df(spark, "categories", data)
    got = {(r[0], r[1]): (r[2], r[3]) for r in hierarchy.category_closure(cats).collect()}
    want = {}
    for c in parents:
        anc, cyc = _walk(parents, c)
        for a, d in anc.items():
            want[(c, a)] = (d, cyc)
    assert got == want
    paths = {r[0]: (r[1], r[2]) for r in hierarchy.category_paths(cats).collect()}
    assert paths[3] == ("n1 > n2 > n3", 2)
    assert paths[8] == ("n7 > n8", 1)
    assert paths[6] == (None, None) and paths[9] == (None, None)
    assert paths[229][1] == 132


# --- similarity --------------------------------------------------------------------------------

def _grams(t):
    words = [w for w in re.split(r"[^\w]+|_", t.lower()) if w]
    out = set()
    for w in words:
        p = "  " + w + " "
        out |= {p[i:i + 3] for i in range(len(p) - 2)}
    return out


def _jac(a, b):
    u = len(a | b)
    return 0.0 if u == 0 else len(a & b) / u


TITLES = ["The Silent Sea", "the silent sea", "The Silent Sea (2nd edition)", "Silent Seas", "A Tale",
          "a tale!", "", "---", "静かな海", "静かな海 上", "Ünïcode Wörds", "unicode words", "X", "x y z",
          "The Silent", "Sea of Silence", "123 456", "123-456", "Café au lait", "cafe au lait"]


def test_duplicate_titles_equals_all_pairs(spark):
    books = spark.createDataFrame(list(enumerate(TITLES, 1)), "book_id long, title string")
    got = {(r[0], r[1]): r[2] for r in similarity.duplicate_titles(books, 0.8).collect()}
    g = {i: _grams(t) for i, t in enumerate(TITLES, 1)}
    want = {(a, b): _jac(g[a], g[b]) for a, b in itertools.combinations(g, 2) if _jac(g[a], g[b]) >= 0.8}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def _exchanges_above_inner_joins(df) -> int:
    """Most shuffles that rows pass after an inner join of the query."""
    above, most = [], 0
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(re.match(r"[\s:+\-|*]*", line).group())
        above = [(d, e) for d, e in above if d < depth]
        if re.search(r"Join.*\bInner\b", line):
            most = max(most, sum(e for _, e in above))
        above.append((depth, re.match(r"[\s:+\-|*]*Exchange", line) is not None))
    return most


def test_candidate_titles_are_judged_without_shuffling_them(spark):
    books = spark.createDataFrame(list(enumerate(TITLES, 1)), "book_id long, title string")
    assert _exchanges_above_inner_joins(similarity.duplicate_titles(books, 0.8)) == 0


def test_duplicate_titles_of_many_copies_and_common_words(spark, monkeypatch):
    monkeypatch.setattr(similarity, "GROUP", 2)
    monkeypatch.setattr(similarity, "TOKEN_SETS", 2)
    titles = TITLES * 3
    books = spark.createDataFrame(list(enumerate(titles, 1)), "book_id long, title string")
    g = {i: _grams(t) for i, t in enumerate(titles, 1)}
    want = [(a, b, round(_jac(g[a], g[b]), 9)) for a, b in itertools.combinations(g, 2) if _jac(g[a], g[b]) >= 0.6]
    assert rows(similarity.duplicate_titles(books, 0.6)) == sorted(want, key=repr)


def test_a_bestsellers_log_rows_do_not_meet_in_one_task(spark):
    log = spark.createDataFrame([(i, 1) for i in range(50)] + [(3, 1)], "log_id long, book_id long")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the tables were large
    try:
        found = approx.hot_books_approx(log)
        assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
        assert rows(found) == [(1, 50.0)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("threshold", [0.3, 0.5])
def test_title_similarity_equals_brute_force(spark, threshold):
    books = spark.createDataFrame(list(enumerate(TITLES, 1)), "book_id long, title string")
    probes = spark.createDataFrame([(100, "silent sea"), (101, "tale"), (102, "静かな"), (103, "")],
                                   "probe_id long, title string")
    got = rows(similarity.title_similarity(books, probes, threshold, 3))
    g = {i: _grams(t) for i, t in enumerate(TITLES, 1)}
    want = []
    for pid, text in [(100, "silent sea"), (101, "tale"), (102, "静かな"), (103, "")]:
        p = _grams(text)
        cands = sorted(((-_jac(p, g[b]), b) for b in g if _jac(p, g[b]) >= threshold))
        want += [(pid, r, b, round(-s, 9)) for r, (s, b) in enumerate(cands[:3], 1)]
    assert got == sorted(want, key=repr)


# --- holds ---------------------------------------------------------------------------------------

def _greedy(holds, copies, on_loan):
    free = {c: b for c, b in copies.items() if c not in on_loan}
    taken, out = set(), {}
    queue = {}
    for h in holds:
        queue.setdefault(h[1], []).append(h)
    order = []
    for book in sorted(queue):
        q = sorted(queue[book], key=lambda h: (h[3] is None, h[3] or 0, h[0]))
        order += q
    for rid, book, named, _ in order:
        if named is not None:
            if named in free and named not in taken:
                taken.add(named)
                out[rid] = named
        else:
            cands = sorted(c for c, b in free.items() if b == book and c not in taken)
            if cands:
                taken.add(cands[0])
                out[rid] = cands[0]
    return out


def test_allocate_holds_equals_sequential_greedy(spark):
    random.seed(3)
    copies = {c: (1 if c < 40 else random.randint(2, 9)) for c in range(1, 120)}
    on_loan = set(random.sample(sorted(copies), 30))
    holds = []
    for rid in range(1, 400):
        book = 1 if rid % 3 else random.randint(2, 10)
        named = random.choice([c for c, b in copies.items() if b == book] or [None]) if rid % 4 == 0 else None
        holds.append((rid, book, named, random.choice([None, 1, 2])))
    res = df(spark, "reservations", [(r, r % 17, b, n, p, "active") for r, b, n, p in holds],
             ["reservation_id", "member_id", "book_id", "copy_id", "priority_order", "status"])
    res = res.withColumn("reservation_date", F.lit(None).cast("timestamp"))
    cps = df(spark, "copies", list(copies.items()), ["copy_id", "book_id"])
    lns = df(spark, "loans", [(i, c, None) for i, c in enumerate(sorted(on_loan))], ["loan_id", "copy_id", "return_date"])
    got = {r[0]: r[1] for r in lending.allocate_holds(res, cps, lns).collect()}
    assert got == _greedy(holds, copies, on_loan)


# --- writes ----------------------------------------------------------------------------------------

def _sequential_insert(existing_keys, existing_emails, batch):
    keys, emails, out = set(existing_keys), set(existing_emails), {}
    for mid, email, ok in sorted(batch, key=lambda r: r[0]):
        if not ok:
            out[mid] = ("quarantined", "not_null")
        elif mid in keys:
            out[mid] = ("quarantined", "primary_key")
        elif email.lower() in emails:
            out[mid] = ("quarantined", "unique")
        else:
            keys.add(mid)
            emails.add(email.lower())
            out[mid] = ("accepted", None)
    return out


def test_insert_quarantine_settles_batch_conflicts_in_order(spark):
    existing = df(spark, "members", [(1, "A", "B", "x@a", D(2020, 1, 1))],
                  ["member_id", "first_name", "last_name", "email", "registration_date"])
    # (member_id, email): 3 and 4 share an email, 4 and 5 share another; 1 exists.
    batch_rows = [(1, "new@a", True), (3, "s@a", True), (4, "S@A", True), (5, "t@a", True), (6, "T@a", True),
                  (7, "X@A", True), (8, None, False)]
    batch = df(spark, "members", [(m, "F", "L", e, D(2024, 1, 1)) for m, e, _ in batch_rows],
               ["member_id", "first_name", "last_name", "email", "registration_date"])
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    batch = writes.apply_defaults(batch, spec("members"), now)
    res = writes.insert_quarantine(existing, batch, spec("members"), ["member_id"])
    got = {r[0]: (r[1], r[2]) for r in res.outcomes.collect()}
    want = _sequential_insert({1}, {"x@a"}, batch_rows)
    assert got == want


def test_delete_actions_follow_references(spark):
    tables = {
        "members": df(spark, "members", [(1,), (2,)], ["member_id"]),
        "fines": df(spark, "fines", [(10, 1, "waived"), (11, 2, "unpaid")], ["fine_id", "member_id", "status"]),
        "payments": df(spark, "payments", [(100, 1, 10), (101, 2, 11), (102, 2, None)],
                       ["payment_id", "member_id", "fine_id"]),
    }
    res = writes.delete_rows(tables, "fines", F.col("status") == "waived")
    assert res.blockers.count() == 0
    assert rows(res.tables["payments"]) == [(100, 1, None), (101, 2, 11), (102, 2, None)]
    blocked = writes.delete_rows(tables, "members", F.col("member_id") == 2)
    assert rows(blocked.blockers) == [("members", 2, "fines", 1), ("members", 2, "payments", 2)]


def test_update_keys_refuses_collisions(spark):
    cats = df(spark, "categories", [(1, "a", None, None), (2, "b", None, 1), (3, "c", None, 1)])
    books = df(spark, "books", [(7, 2), (8, 3), (9, None)], ["book_id", "category_id"])
    ok = writes.update_keys({"categories": cats, "books": books}, "categories",
                            spark.createDataFrame([(2, 20), (3, 30)], "old_key long, new_key long"))
    assert ok.collisions.count() == 0
    assert rows(ok.tables["books"]) == [(7, 20), (8, 30), (9, None)]
    bad = writes.update_keys({"categories": cats, "books": books}, "categories",
                             spark.createDataFrame([(2, 3)], "old_key long, new_key long"))
    assert rows(bad.collisions) == [("existing_key", 2, 3)]
    parent = writes.update_keys({"categories": cats, "books": books}, "categories",
                                spark.createDataFrame([(1, 10)], "old_key long, new_key long"))
    assert parent.collisions.count() == 2


def test_assign_uuid_is_stable_and_version_4(spark):
    d = spark.range(500).withColumnRenamed("id", "payment_id")
    u = writes.assign_uuid(d, "payment_uuid")
    a = {r[0]: r[1] for r in u.collect()}
    b = {r[0]: r[1] for r in u.collect()}
    assert a == b and len(set(a.values())) == 500
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(v) for v in a.values())
    assert u.join(u.withColumnRenamed("payment_uuid", "again"), "payment_id").filter(
        F.col("payment_uuid") != F.col("again")).count() == 0


def test_apply_defaults_fills_only_omitted_columns(spark):
    now = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    batch = spark.createDataFrame([(1, None)], "member_id long, status string")
    out = writes.apply_defaults(batch, spec("members"), now).select("member_id", "status", "membership_type")
    assert out.collect()[0].asDict() == {"member_id": 1, "status": None, "membership_type": "regular"}


# --- log payload and history --------------------------------------------------------------------------

def test_log_payload_types_and_repeated_keys(spark):
    # Made-up payloads, some deliberately malformed.
    data = [(1, '{"loan_id": 5, "channel": "web", "amount_cents": 250}'),
            (2, '{"loan_id": 5, "loan_id": 6}'),
            (3, '{"loan_id": "5", "channel": 7}'),
            (4, '{"loan_id": 5'),
            (5, None),
            (6, '[{"loan_id": 5}]'),
            (7, '  {"channel": "desk"}  ')]
    log = df(spark, "transaction_log", data, ["log_id", "details"])
    got = rows(lookups.log_payload(log))
    assert got == [(1, 5, "web", 250), (2, 6, None, None), (3, None, None, None), (4, None, None, None),
                   (5, None, None, None), (6, None, None, None), (7, None, "desk", None)]


def test_member_history_counts_replays_once(spark):
    ts = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    data = [(i, 1, ts(i), "loan") for i in range(1, 9)] + [(8, 1, ts(8), "loan"), (7, 1, ts(7), "loan"),
                                                         (20, 1, None, "return"), (30, 2, ts(1), "loan")]
    log = df(spark, "transaction_log", data, ["log_id", "member_id", "transaction_date", "transaction_type"])
    got = [(r[0], r[1], r[2]) for r in rows(lookups.member_history(log, 5))]
    assert got == sorted([(1, 1, 8), (1, 2, 7), (1, 3, 6), (1, 4, 5), (1, 5, 4), (2, 1, 30)], key=repr)


# --- approximate statistics ------------------------------------------------------------------------------

def test_approximate_statistics_meet_their_bounds(spark):
    random.seed(11)
    loans = [(i, random.randint(1, 5000), D(2024, random.randint(1, 12), 1)) for i in range(40000)]
    d = df(spark, "loans", loans, ["loan_id", "member_id", "loan_date"])
    est = {r[0]: r[1] for r in approx.distinct_borrowers_approx(d).collect()}
    exact = {}
    for _, m, day in loans:
        exact.setdefault(day, set()).add(m)
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())

    log = [(i, 1 if i % 10 == 0 else (2 if i % 50 == 1 else random.randint(3, 2000))) for i in range(30000)]
    log += log[:300]  # replays
    lg = df(spark, "transaction_log", log, ["log_id", "book_id"])
    hot = {r[0]: r[1] for r in approx.hot_books_approx(lg).collect()}
    distinct = {}
    for lid, b in set(log):
        distinct[b] = distinct.get(b, 0) + 1
    total = sum(distinct.values())
    must = {b for b, n in distinct.items() if n >= 0.01 * total}
    never = {b for b, n in distinct.items() if n < 0.005 * total}
    assert must <= hot.keys() and not (hot.keys() & never)
    assert all(abs(hot[b] - distinct[b]) <= 0.01 * distinct[b] for b in hot)


def test_loan_duration_quantiles_are_within_rank_error(spark):
    random.seed(5)
    loans = []
    for i in range(20000):
        start = D(2023, 1, 1) + dt.timedelta(days=random.randint(0, 700))
        loans.append((i, start, start + dt.timedelta(days=int(random.expovariate(1 / 20)))))
    d = df(spark, "loans", loans, ["loan_id", "loan_date", "return_date"])
    for r in approx.loan_duration_quantiles_approx(d).collect():
        durs = sorted((b - a).days for _, a, b in loans if a.year == r["year"])
        assert r["n"] == len(durs)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in durs
            assert sum(x <= v for x in durs) >= (q - 0.01) * len(durs)
            assert sum(x < v for x in durs) <= (q + 0.01) * len(durs)


# --- typed loading from text files ------------------------------------------------------------

def test_load_typed_splits_rows_that_do_not_convert(spark):
    import tempfile
    from shelfwise.sources.tables import load_typed

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/fines_csv"
    # Made-up fine rows; two are deliberately malformed.
    spark.createDataFrame(
        [("1", "7", "", "2.50", "late", "2024-01-02", None, "unpaid"),
         ("2", "x7", "", "1.00", "late", "2024-01-02", None, "paid"),
         ("3", "8", "12", "abc", "lost", "2024-13-40", None, None)],
        "fine_id string, member_id string, loan_id string, amount string, reason string, fine_date string, "
        "paid_date string, status string").write.option("header", True).csv(folder)
    typed, rejected = load_typed(spark, spec("fines"), folder, "csv", header="true")
    assert [f.dataType.simpleString() for f in typed.schema.fields][:4] == ["bigint", "bigint", "bigint",
                                                                          "decimal(10,2)"]
    assert rows(typed.select("fine_id", "member_id", "amount")) == [(1, 7, "2.50")]
    bad = {r["fine_id"]: sorted(r["failed_columns"]) for r in rejected.collect()}
    assert bad == {"2": ["member_id"], "3": ["amount", "fine_date"]}


# --- results do not depend on partitioning ---------------------------------------------------------

@pytest.mark.parametrize("name", ["reservation_queue", "allocate_holds", "member_history", "category_closure",
                                  "duplicate_titles", "integrity_violations", "top_borrowed_books"])
def test_results_do_not_depend_on_partition_count(spark, sf001, name):
    from shelfwise.plans import runs

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows(getattr(runs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = rows(getattr(runs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


def test_titles_are_shuffled_only_to_rank_the_best_of_each_probe(spark):
    books = spark.createDataFrame(list(enumerate(TITLES, 1)), "book_id long, title string")
    found = similarity.title_similarity(books, books.withColumnRenamed("book_id", "probe_id"), 0.3, 3)
    assert _exchanges_above_inner_joins(found) == 1


def test_probes_too_many_to_send_to_every_task_find_the_same_titles(spark, monkeypatch):
    books = spark.createDataFrame(list(enumerate(TITLES * 20, 1)), "book_id long, title string")
    probes = books.filter("book_id <= 20").withColumnRenamed("book_id", "probe_id")
    few = rows(similarity.title_similarity(books, probes, 0.3, 3))
    monkeypatch.setattr(similarity, "BROADCAST_PROBES", 0)
    assert rows(similarity.title_similarity(books, probes, 0.3, 3)) == few
    assert [r[2] for r in few if r[0] == 1] == [1, 2, 21]  # of equal titles, those with the smallest ids


def test_title_similarity_on_snapshot_titles_equals_brute_force(spark, sf001):
    import os
    import pyarrow.parquet as pq

    titles = {r["book_id"]: r["title"] for r in
              pq.read_table(os.path.join(sf001, "books.parquet"), columns=["book_id", "title"]).to_pylist()}
    books = spark.createDataFrame(list(titles.items()), "book_id long, title string")
    probe_rows = [(bid + 100000, t) for bid, t in titles.items() if bid % 25 == 0]
    probes = spark.createDataFrame(probe_rows, "probe_id long, title string")
    got = rows(similarity.title_similarity(books, probes, 0.3, 5))
    g = {b: _grams(t) for b, t in titles.items()}
    want = []
    for pid, text in probe_rows:
        p = _grams(text)
        cands = sorted((-_jac(p, g[b]), b) for b in g if _jac(p, g[b]) >= 0.3)
        want += [(pid, r, b, round(-s, 9)) for r, (s, b) in enumerate(cands[:5], 1)]
    assert got == sorted(want, key=repr)

"""Queries without reference SQL, checked against plain-Python computations
over the same snapshot."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq

from shelfwise.plans import runs


def _payload(text):
    if text is None:
        return None, None, None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None, None, None
    if not isinstance(obj, dict):
        return None, None, None

    def whole(v):
        return v if isinstance(v, int) and not isinstance(v, bool) else None

    ch = obj.get("channel")
    return whole(obj.get("loan_id")), ch if isinstance(ch, str) else None, whole(obj.get("amount_cents"))


def test_log_payload_matches_python_json(spark, sf001):
    rows = pq.read_table(os.path.join(sf001, "transaction_log.parquet"), columns=["log_id", "details"]).to_pylist()
    want = {r["log_id"]: _payload(r["details"]) for r in rows}
    got = {r[0]: (r[1], r[2], r[3]) for r in runs.log_payload(spark, sf001).collect()}
    assert got == want


def test_approximate_queries_meet_their_bounds_on_the_snapshot(spark, sf001):
    import duckdb

    loans = os.path.join(sf001, "loans.parquet")
    exact = dict(duckdb.sql(f"SELECT date_trunc('month', loan_date)::DATE, count(DISTINCT member_id) "
                            f"FROM '{loans}' GROUP BY 1").fetchall())
    est = {r[0]: r[1] for r in runs.distinct_borrowers_approx(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - n) <= 0.05 * n for m, n in exact.items())

    log = os.path.join(sf001, "transaction_log.parquet")
    per_book = dict(duckdb.sql(f"SELECT book_id, count(DISTINCT log_id) FROM '{log}' WHERE book_id IS NOT NULL "
                               "GROUP BY 1").fetchall())
    total = sum(per_book.values())
    hot = {r[0]: r[1] for r in runs.hot_books_approx(spark, sf001).collect()}
    assert {b for b, n in per_book.items() if n >= 0.01 * total} <= hot.keys()
    assert not hot.keys() & {b for b, n in per_book.items() if n < 0.005 * total}
    assert all(abs(hot[b] - per_book[b]) <= 0.01 * per_book[b] for b in hot)

    durations = {}
    for y, d in duckdb.sql(f"SELECT year(loan_date), return_date - loan_date FROM '{loans}' "
                           "WHERE return_date IS NOT NULL AND return_date >= loan_date").fetchall():
        durations.setdefault(y, []).append(d)
    got = {r["year"]: r for r in runs.loan_duration_quantiles_approx(spark, sf001).collect()}
    assert got.keys() == durations.keys()
    for y, ds in durations.items():
        assert got[y]["n"] == len(ds)
        for q, v in ((0.5, got[y]["p50"]), (0.9, got[y]["p90"]), (0.99, got[y]["p99"])):
            assert v in ds
            assert sum(x <= v for x in ds) >= (q - 0.01) * len(ds)
            assert sum(x < v for x in ds) <= (q + 0.01) * len(ds)

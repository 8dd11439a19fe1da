"""The hold forecast against serving the queue one hold after another."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from conftest import rows
from shelfwise.operators import hold_forecast
from shelfwise.plans import runs

AS_OF = dt.date(2025, 1, 1)
HOLDS = ("reservation_id long, book_id long, member_id long, copy_id long, priority_order int, reservation_date timestamp, "
         "status string")


def tidy(text):
    return None if text is None else text.rstrip(" ").lower()


def serve_in_turn(holds, copies, loans, loan_days=14):
    """``holds`` as in HOLDS, ``copies`` (copy, book, status), ``loans`` (copy, due, returned)."""
    free = defaultdict(dict)
    for copy, book, status in copies:
        if copy is not None and book is not None and tidy(status) not in ("lost", "withdrawn"):
            due = [d for c, d, back in loans if c == copy and back is None and d is not None]
            free[book][copy] = max([AS_OF, *due])
    out = []
    waiting = [h for h in holds if tidy(h[6]) == "active"]
    for rid, book, _, copy, *_ in sorted(waiting, key=lambda h: [(x is None, x) for x in (h[4], h[5], h[0])]):
        mine = free[book] if book is not None else {}
        if copy is None and mine:
            copy = min(mine, key=lambda c: (mine[c], c))
        if copy not in mine:
            out.append((rid, None, None))
            continue
        out.append((rid, copy, mine[copy].isoformat()))
        mine[copy] += dt.timedelta(days=loan_days)
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed, loan_days", [(1, 14), (2, 1), (3, 5)])
def test_forecast_equals_serving_in_turn(spark, monkeypatch, seed, loan_days):
    monkeypatch.setattr(hold_forecast, "TURNS", 3)
    pick = random.Random(seed)
    copies = [(c, pick.choice([1, 1, 1, 2, 3, None]), pick.choice(["available", "Lost ", "withdrawn", None, "on loan"]))
              for c in range(40)] + [(None, 1, "available")]
    copies += copies[:5]  # repeated rows are one copy
    loans = [(pick.choice([None, *range(40)]), pick.choice([None, AS_OF + dt.timedelta(days=pick.randint(-30, 40))]),
              pick.choice([None, None, AS_OF])) for _ in range(40)]
    # Book 1 has most holds; book 9 has no copies.
    holds = [(i, pick.choice([1, 1, 1, 1, 2, 3, 9, None]), 7, pick.choice([None, None, None, pick.randint(0, 45)]),
              pick.choice([None, 1, 2]), pick.choice([None, dt.datetime(2024, 5, pick.randint(1, 9))]),
              pick.choice(["active", "ACTIVE ", "active", "fulfilled", None])) for i in range(300)]
    got = hold_forecast.forecast_hold_dates(
        spark.createDataFrame(holds, HOLDS), spark.createDataFrame(copies, "copy_id long, book_id long, status string"),
        spark.createDataFrame(loans, "copy_id long, due_date date, return_date date"), AS_OF, loan_days)
    assert rows(got) == serve_in_turn(holds, copies, loans, loan_days)


def test_empty_tables_and_holds_without_copies(spark):
    none = [spark.createDataFrame([], s) for s in (
        "copy_id long, book_id long, status string", "copy_id long, due_date date, return_date date")]
    assert rows(hold_forecast.forecast_hold_dates(spark.createDataFrame([], HOLDS), *none, AS_OF)) == []
    one = spark.createDataFrame([(1, 1, 1, None, 1, None, "active")], HOLDS)
    assert rows(hold_forecast.forecast_hold_dates(one, *none, AS_OF)) == [(1, None, None)]
    with pytest.raises(ValueError, match="loan_days"):
        hold_forecast.forecast_hold_dates(one, *none, AS_OF, 0)


def test_forecast_of_the_snapshot(spark, sf001):
    def read(table, *columns):
        found = pq.read_table(os.path.join(sf001, f"{table}.parquet"), columns=list(columns)).to_pylist()
        return [tuple(r[c] for c in columns) for r in found]

    holds = read("reservations", "reservation_id", "book_id", "member_id", "copy_id", "priority_order", "reservation_date", "status")
    open_loans = [x for x in read("loans", "copy_id", "due_date", "return_date") if x[2] is None]
    latest = {}
    for copy, due, _ in open_loans:
        if due is not None:
            latest[copy] = max(due, latest.get(copy, due))
    copies = read("copies", "copy_id", "book_id", "status")
    named = {h[1] for h in holds}
    copies = [c for c in copies if c[1] in named]
    wanted = {c[0] for c in copies}
    want = serve_in_turn(holds, copies, [(c, d, None) for c, d in latest.items() if c in wanted and d > AS_OF])
    got = rows(runs.forecast_hold_dates(spark, sf001))
    assert len(got) > 100 and got == want

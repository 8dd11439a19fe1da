"""Payments settle fines as they would one after the other."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from shelfwise.operators.settlement import settle_payments
from shelfwise.plans import runs
from shelfwise.sources.tables import Tables

FINES = "fine_id long, member_id long, amount decimal(10,2), fine_date date, status string"
PAYMENTS = "payment_id long, member_id long, fine_id long, amount_cents int, received_at timestamp"


def one_by_one(fines, payments) -> list[tuple]:
    status = {f.fine_id: (f.status or "").rstrip().lower() for f in fines}
    owes = {f.fine_id: 0 if status[f.fine_id] == "waived" else max(0, int(f.amount * 100)) for f in fines}
    open_fines = defaultdict(list)
    for f in sorted(fines, key=lambda f: (f.fine_date, f.fine_id)):
        if status[f.fine_id] == "unpaid":
            open_fines[f.member_id].append(f.fine_id)
    queue = sorted((p for p in payments if p.amount_cents > 0), key=lambda p: (p.received_at, p.payment_id))
    left, out = {p.payment_id: p.amount_cents for p in queue}, []

    def pay(p, fine):
        cents = min(left[p.payment_id], owes[fine])
        if cents:
            out.append((p.payment_id, fine, cents))
            left[p.payment_id] -= cents
            owes[fine] -= cents

    for p in queue:
        if p.fine_id in owes:
            pay(p, p.fine_id)
    for p in queue:
        for fine in open_fines[p.member_id]:
            pay(p, fine)
        if left[p.payment_id]:
            out.append((p.payment_id, None, left[p.payment_id]))
    return sorted(out, key=repr)


def test_overpayments_settle_other_fines_oldest_first(spark):
    day = dt.date(2024, 1, 1)
    fines = spark.createDataFrame([
        (1, 1, Decimal("5.00"), day, "unpaid"), (2, 1, Decimal("250.00"), dt.date(2023, 1, 1), "Unpaid "),
        (3, 1, Decimal("9.00"), day, "waived"), (4, 1, Decimal("1.00"), day, None), (5, 2, Decimal("0.00"), day, "unpaid"),
        (6, 3, Decimal("3.00"), day, "unpaid")], FINES)
    at = dt.datetime(2024, 2, 1, 12)
    payments = spark.createDataFrame([
        (10, 1, 1, 700, at), (11, 1, 3, 30_000, at), (12, 1, None, 50, at - dt.timedelta(days=1)), (13, 2, 5, 40, at),
        (14, 3, 99, 100, at), (15, 3, None, 0, at), (16, 3, None, -5, at), (17, 9, 4, 60, at), (18, 1, 4, 60, at)], PAYMENTS)
    found = sorted(map(tuple, settle_payments(fines, payments).collect()), key=repr)
    assert found == sorted([
        (10, 1, 500), (17, 4, 60), (18, 4, 40), (12, 2, 50), (10, 2, 200), (11, 2, 24_750), (11, None, 5_250),
        (18, None, 20), (13, None, 40), (14, 6, 100)], key=repr)
    assert found == one_by_one(fines.collect(), payments.collect())


def test_one_busy_account(spark):
    fines = spark.range(3000).selectExpr(
        "id as fine_id", "if(id % 3 = 0, 1, id % 50) as member_id", "cast((id * 7919 % 4000) / 100 as decimal(10,2)) as amount",
        "date_add(date'2023-01-01', cast(id * 31 % 90 as int)) as fine_date", "if(id % 5 = 0, 'paid', 'unpaid') as status")
    payments = spark.range(4000).selectExpr(
        "id as payment_id", "if(id % 3 = 0, 1, id % 60) as member_id", "if(id % 4 = 0, id * 13 % 3100, null) as fine_id",
        "cast(id * 104729 % 2500 as int) as amount_cents",
        "timestamp'2024-01-01 00:00:00' + make_interval(0, 0, 0, 0, cast(id * 17 % 900 as int)) as received_at")
    found = sorted(map(tuple, settle_payments(fines, payments).collect()), key=repr)
    assert found == one_by_one(fines.collect(), payments.collect())


def test_whole_tables(spark, sf001):
    t = Tables(spark, sf001)
    found = sorted(map(tuple, runs.settle_payments(spark, sf001).collect()), key=repr)
    assert found == one_by_one(t["fines"].collect(), t["payments"].collect())

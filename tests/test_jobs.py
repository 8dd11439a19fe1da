"""Jobs that write: refusals leave tables alone, reruns change nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import rows
from shelfwise.plans import maintenance
from shelfwise.sources.tables import Tables

AS_OF = dt.date(2025, 1, 1)


def test_nightly_close_is_idempotent(spark, sf001):
    t = Tables(spark, sf001)
    out1 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = maintenance.nightly_close(t["loans"], t["reservations"], t["fines"], AS_OF, Decimal("0.25"), out1)
    assert first.collect()[0]["fines_created"] > 0
    out2 = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    again = maintenance.nightly_close(spark.read.parquet(f"{out1}/loans"), spark.read.parquet(f"{out1}/reservations"),
                                      spark.read.parquet(f"{out1}/fines"), AS_OF, Decimal("0.25"), out2)
    r = again.collect()[0]
    assert (r["loans_marked"], r["holds_expired"], r["fines_created"], r["fines_amount"]) == (0, 0, 0, Decimal("0.00"))
    fines = spark.read.parquet(f"{out1}/fines")
    assert fines.select("fine_id").distinct().count() == fines.count()


def test_publish_catalog_refuses_existing_tables_without_replace(spark, sf001):
    t = Tables(spark, sf001, ["categories", "books"])
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lib"
    made = rows(maintenance.publish_catalog(t, "lib_test", loc, replace=False))
    assert [r[0] for r in sorted(made, key=lambda r: r[1])] == ["categories", "books"]
    desc = {r[0]: r[2] for r in spark.sql("DESCRIBE TABLE lib_test.books").collect()}
    assert desc["available_copies"] == "Copies on the shelf"
    with pytest.raises(ValueError):
        maintenance.publish_catalog(t, "lib_test", loc, replace=False)
    assert spark.table("lib_test.books").count() == t["books"].count()
    again = rows(maintenance.publish_catalog(t, "lib_test", loc, replace=True))
    assert again == made


def test_refused_delete_writes_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, sf001)
    blockers = maintenance.delete_members_restrict(t, F.col("member_id") <= 50, out)
    assert blockers.count() > 0
    import os
    assert not os.path.exists(f"{out}/members")


def test_publish_reports_rerun_replaces_folder(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, sf001)
    a = rows(maintenance.publish_reports(t, AS_OF, out))
    b = rows(maintenance.publish_reports(t, AS_OF, out))
    assert a == b
    assert spark.read.parquet(f"{out}/overdue_books/as_of=2025-01-01").count() == dict(a)["overdue_books"]

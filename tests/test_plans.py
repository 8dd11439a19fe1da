"""Physical plans stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import pytest

from shelfwise.plans import runs

READ_ONLY = [
    "available_books", "overdue_books", "member_loan_status", "member_loan_totals", "member_statement",
    "check_not_null", "check_primary_key", "check_unique", "check_unique_collated", "check_unique_expression",
    "check_foreign_keys", "check_predicates", "check_enums", "check_types", "check_json", "audit_catalog",
    "open_loans_per_member", "open_loans_per_copy", "copies_by_status", "title_match", "loans_due",
    "loan_volume", "reservation_demand", "log_activity", "member_history", "member_activity", "staff_workload",
    "top_borrowed_books", "author_loan_counts", "unapplied_payments", "category_contents", "log_payload",
    "mark_overdue", "expire_reservations", "assess_fines", "fine_balances", "fine_aging", "double_loans",
    "reconcile_inventory", "book_credits", "reservation_queue", "hold_candidates", "category_closure",
    "category_paths", "category_rollup", "category_loan_rollup", "duplicate_titles",
    "distinct_borrowers_approx", "loan_duration_quantiles_approx", "hot_books_approx",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_python_or_cartesian_operators(spark, sf001, name):
    plan = _plan(getattr(runs, name)(spark, sf001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_read_only_needed_columns(spark, sf001):
    plan = runs.overdue_books(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "notes" not in plan and "address" not in plan and "description" not in plan

"""What outside researchers get to see of the loan history."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from shelfwise.plans import runs
from shelfwise.sources.tables import Tables


def test_loans_are_published_without_identities(spark, sf001):
    t = Tables(spark, sf001)
    loans = t["loans"].collect()
    kinds = {m.member_id: (m.membership_type or "").rstrip().lower() for m in t["members"].select("member_id", "membership_type").collect()}
    borrowers = defaultdict(set)
    for r in loans:
        borrowers[r.book_id].add(r.member_id)
    rare = sorted(borrowers, key=lambda b: len(borrowers[b]))[:20]
    want = Counter((kinds.get(r.member_id) or None, r.book_id if len(borrowers[r.book_id]) >= 5 else None, r.loan_date.replace(day=1),
                    (r.return_date - r.loan_date).days if r.return_date else None) for r in loans)
    published = runs.pseudonymise_loans(spark, sf001, secret="for the test")
    assert published.columns == ["reader", "membership_type", "book_id", "loan_month", "days_kept"]
    got = published.collect()
    assert Counter(tuple(r)[1:] for r in got) == want
    assert all(len(borrowers[b]) >= 5 or b not in {r.book_id for r in got} for b in rare)
    # Readers are told apart exactly as members are, and not by a plain digest of the id.
    assert Counter(Counter(r.reader for r in got).values()) == Counter(Counter(r.member_id for r in loans).values())
    plain = {hashlib.sha256(str(r.member_id).encode()).hexdigest() for r in loans}
    assert plain.isdisjoint(r.reader for r in got)


def test_each_run_has_pseudonyms_of_its_own(spark, sf001):
    one = {r.reader for r in runs.pseudonymise_loans(spark, sf001).select("reader").distinct().collect()}
    two = {r.reader for r in runs.pseudonymise_loans(spark, sf001).select("reader").distinct().collect()}
    assert len(one) == len(two) and one.isdisjoint(two)

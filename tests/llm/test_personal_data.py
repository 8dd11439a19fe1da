"""Personal data: rules against plain patterns, and the tagger on held-out text.

All names, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfwise.llm import personal_data as pd

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end()) for rank, (kind, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if passes(kind, m.group())]
    return sorted(found)


def with_check_digit(digits: str) -> str:
    return next(digits + str(k) for k in range(10) if passes("card", digits + str(k)))


def test_rules_equal_plain_patterns():
    rng = random.Random(1)
    pieces = ["@", "@@", ".", "..", "a.b", "x-y", "+", "+1", " ", "-", "(", ")", "12", "255", "256", "4.3", "é", "１",
              "a@b.c", "@b.c@d.e", "1.2.3.4", "0001.2.3.4.5.6.7.8", "+44 20 7946 0958", "\n", "%", with_check_digit("411111111111111")]
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 12)))
        assert pd.rule_spans(text) == plain_spans(text), text


def test_long_runs_take_linear_time():
    for text in ["1" * 400_000, "a" * 400_000, "1.." * 150_000, "+1 " * 100_000, "a@" * 100_000]:
        assert pd.rule_spans(text) == []


def sentences(seed: int, n: int) -> list[tuple[int, str]]:
    rng = random.Random(seed)

    def d(k: int) -> str:
        return "".join(rng.choice("0123456789") for _ in range(k))

    out = []
    for i in range(n):
        words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(30)]
        value = [f"{words[0]}.{d(2)}@{words[1]}.example.org", ".".join(str(rng.randrange(256)) for _ in range(4)),
                 with_check_digit(d(15)), f"+1 ({d(3)}) {d(3)}-{d(4)}", f"{d(4)}-{d(2)}-{d(2)}"][i % 5]
        out.append((i, " ".join(words[:15] + [value] + words[15:])))
    return out


@pytest.fixture(scope="module")
def tagger(spark):
    docs = spark.createDataFrame(sentences(1, 600), "doc_id long, text string")
    return pd.learn_tagger(pd.find_personal_data(docs, name="spans"))


def test_the_tagger_finds_held_out_spans_by_itself(tagger):
    texts = [t for _, t in sentences(2, 300)]
    found = pd._tag(tagger, texts)
    right = sum(set(f) == set(pd.rule_spans(t)) for f, t in zip(found, texts))
    assert right >= 0.9 * len(texts)


def test_the_tagger_adds_forms_without_a_rule_and_leaves_other_numbers(spark, tagger):
    rows = [(0, "please call (212) 555-0123 before noon"), (1, "the host 10[.]20[.]0[.]7 is down again"),
            (2, "sold on 2024-01-15 at 12:30 for $3.99, see page 1234"), (3, None), (4, ""), (4, ""), (None, "mail ann@example.org now")]
    found = pd.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), tagger).collect()
    assert len(found) == len(rows)
    spans = {r.doc_id: [(s.kind, r.text[s.start:s.end], s.found_by) for s in r.personal_data] for r in found}
    assert spans == {0: [("phone", "(212) 555-0123", "tagger")], 1: [("ip", "10[.]20[.]0[.]7", "tagger")], 2: [], 3: [],
                     4: [], None: [("email", "ann@example.org", "rule")]}


def test_rule_spans_stay_whatever_the_tagger_says(spark, tagger):
    long_text = " ".join(t for _, t in sentences(3, 900))
    rows = [(1, long_text, "x", 5), (2, long_text, "x", 5), (3, "7 " * 9000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Spans string, kind int")
    found = pd.find_personal_data(docs, tagger).collect()
    for r in found:
        kept = [(s.start, pd.KINDS.index(s.kind), s.end) for s in r.personal_data if s.found_by == "rule"]
        assert kept == plain_spans(r.text)
    assert [(r.Spans, r.kind) for r in found] == [("x", 5), ("x", 5), (None, None)]


def test_tables_without_personal_data_have_no_tagger(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pd.learn_tagger(pd.find_personal_data(empty, name="spans")) is None
    harmless = spark.createDataFrame([(1, "on page 12"), (2, None)], "doc_id long, text string")
    assert pd.learn_tagger(pd.find_personal_data(harmless, name="spans")) is None
    assert pd.find_personal_data(empty).count() == 0


def test_document_personal_data(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    got = {r.doc_id: r for r in pd.document_personal_data(spark, sf001).collect()}
    assert len(got) == len(texts)
    for t in texts:
        want = plain_spans(t.text)
        r = got[t.doc_id]
        assert [r[f"n_{k}"] for k in pd.KINDS] == [sum(x[1] == k for x in want) for k in range(4)]
        listed = [f"{pd.KINDS[k]}:{s}:{e}" for s, k, e in want]
        assert set(listed) <= set(r.spans.split(","))
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()

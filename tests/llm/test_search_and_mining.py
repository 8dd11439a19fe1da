"""Hard negatives and lexical search against brute force, on rows made up for
the tests: nulls, ties, repeated rows, odd numbers and very long texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import hard_negatives as hn
from shelfwise.llm import lexical_search as ls


# --- hard negatives ------------------------------------------------------------------------------

@pytest.mark.parametrize("size,width", [(80, 64), (2**20, 64), (2**28, 30), (3, 3000), (2**27, 5), (5, 1)])
def test_products_are_exact(size, width):
    rng = np.random.default_rng(size + width)
    a, b = rng.integers(-size, size + 1, (20, width)), rng.integers(-size, size + 1, (30, width))
    assert (hn.exact_products(a, b).astype(object) == a.astype(object) @ b.T.astype(object)).all()


def plain_negatives(rows: list[tuple], positives: int = 5, negatives: int = 5) -> list[tuple]:
    vectors = {}
    for i, label, v in rows:
        if None in (i, label, v) or any(x is None or not math.isfinite(x) for x in v):
            continue
        vectors[i] = min(vectors.get(i, (label, v)), (label, v))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in vectors.items()}
    out = []
    for a in (i for i in whole if i % 100 == 0):
        score = {i: sum(x * y for x, y in zip(v, whole[a][1])) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        same = [i for i in order if whole[i][0] == whole[a][0] and i != a][:positives]
        for p in same:
            fit = [i for i in order if whole[i][0] != whole[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out += [(a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(fit[:negatives])]
    return sorted(out)


def vectors(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, rng.choice([0, 0, 1, 2]), [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(6)]) for i in range(n)]
    rows += [(i, 1, [0.5] * 6) for i in range(n, n + 60)]              # a very common vector
    rows += [rows[3], (5, 2, [1.0] * 6), (None, 1, [1.0] * 6), (n + 100, None, [1.0] * 6), (n + 101, 1, None)]
    return rows + [(n + 102, 1, [1.0, None] * 3), (n + 103, 1, [float("nan")] * 6), (n + 104, 1, [float("inf")] * 6),
                   (n + 105, 1, [1.0, 1.0]), (n + 106, 1, [])]


@pytest.mark.parametrize("blocks", [(8192, 65536), (2, 40)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hn, "ROW_BLOCK", blocks[1])
    rows = vectors(601)
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, rank string")
    assert sorted(map(tuple, hn.mine_hard_negatives(table).collect())) == plain_negatives(rows)


def test_no_vectors_no_negatives(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert hn.mine_hard_negatives(spark.createDataFrame([], schema)).collect() == []
    assert hn.mine_hard_negatives(spark.createDataFrame([(1, 1, [1.0]), (2, 2, [1.0])], schema)).collect() == []


# --- lexical search ------------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs: list[tuple], items: list[tuple], count: int = 10) -> list[tuple]:
    known = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    known = [(i, c) for i, c in known if c]
    n, total = len(known), sum(c.total() for _, c in known)
    df = Counter(w for _, c in known for w in c)
    asked: dict = {}
    for i, t in set(items):
        if i is not None:
            asked.setdefault(i, Counter()).update(TERM.findall((t or "").translate(LOWER)))
    out = []
    for item, terms in asked.items():
        weight = {w: k * math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w, k in terms.items() if df[w]}
        scores = []
        for i, c in known:
            m = 25 + 75 * c.total() * n // total
            scores.append((-sum(x * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, x in weight.items() if w in c), i))
        out += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:count])]
    return sorted(out)


def texts(n: int) -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(n)
    words = ["the", "The", "of", "été", "Été", "x1", "1", "日本", "a_b", "c-d", "e.f", *(f"w{k}" for k in range(150))]

    def some(k: int) -> str:
        return " ".join(words[min(int(rng.expovariate(0.05)), len(words) - 1)] for _ in range(k))

    docs = [(i, some(rng.randrange(1, 60))) for i in range(n)]
    docs += [(n + i, docs[0][1]) for i in range(40)]                   # copies tie
    docs += [docs[1], (n + 50, None), (n + 51, ""), (n + 52, "!?"), (None, "w1 w2"), (n + 53, some(60000))]
    items = [(i, some(rng.randrange(1, 30))) for i in range(12)] + [(20, " ".join(words)), (21, None), (22, "nowhere"), (23, "")]
    return docs, items + [items[0], (1, "w3 w3 w4"), (None, "w1")]


@pytest.mark.parametrize("blocks", [(16384, 2048), (50, 5)])
def test_search_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(ls, "DOCUMENT_BLOCK", blocks[0])
    monkeypatch.setattr(ls, "QUERY_BLOCK", blocks[1])
    monkeypatch.setattr(ls, "AT_ONCE", 3)
    docs, items = texts(400)
    found = ls.search_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
                                spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, n int"))
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items)


def test_empty_tables_give_no_documents(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ls.search_documents(docs.limit(0), items).collect() == []
    assert ls.search_documents(docs, items.limit(0)).collect() == []


def test_documents_for_benchmark(spark, sf001):
    def read(table: str, key: str) -> list[tuple]:
        return [tuple(r) for r in spark.read.parquet(f"{sf001}/{table}.parquet").select(key, "text").collect()]

    found = ls.documents_for_benchmark(spark, sf001).collect()
    assert sorted(map(tuple, found)) == plain_search(read("documents", "doc_id"), read("benchmark", "item_id"))

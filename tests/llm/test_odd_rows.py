"""Repeated rows, ids that are null, number signs and crowded districts."""

from __future__ import annotations

import random
from collections import defaultdict

import plain_versions as plain
import pytest

from shelfwise.llm import language, near_duplicates, packing, quality, secrets


def test_a_document_given_twice_loses_no_more_lines(spark):
    menu = " ".join(f"menu{k}" for k in range(40))
    rows = [(i, menu + "\n" + " ".join(f"w{i}x{k}" for k in range(60)), "h") for i in range(25)]
    docs = spark.createDataFrame([*rows, rows[0], (None, *rows[1][1:]), (None, *rows[1][1:])], "doc_id long, text string, source string")
    found = quality.judge_quality(docs).collect()
    assert len(found) == 28
    assert {(r.n_common_words, r.kept) for r in found} == {(40, True)}


@pytest.mark.parametrize("text", ["½", "² ① 12", "—", "", None])
def test_texts_without_a_letter_have_no_language(text):
    model = language.LanguageModel({"en": b"the quick brown fox", "de": b"der schnelle braune fuchs"})
    assert model.predict(text)[0] == language.UNKNOWN
    assert model.predict(f"{text or ''} the quick fox")[0] == "en"


def test_a_column_called_spans_is_replaced_whatever_its_case(spark):
    docs = spark.createDataFrame([(1, "AKIA" + "A" * 16, "x")], "doc_id long, text string, Spans string")   # a made-up key
    assert [s.kind for s in secrets.find_secrets(docs).first()["spans"]] == ["access"]


def filled(rows) -> list[int]:
    """Tokens of each sequence; its pieces leave no gap."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
    return [sum(n for _, n in parts) for parts in sequences.values()]


@pytest.mark.parametrize("sizes,parts,most", [
    ([4000] * 3999, 7, 3999),                                             # none fit together
    ([random.Random(1).randrange(1, 600) for _ in range(9000)], 50, 662),   # small ones fill up
])
def test_no_sequence_overflows_however_rows_are_partitioned(spark, sizes, parts, most):
    rows = [(i, 0, 0, n, i) for i, n in enumerate(sizes)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long").repartition(parts)
    found = filled(packing.pack_pieces(pieces, district=500).collect())
    assert sum(found) == sum(sizes) and max(found) <= packing.CAPACITY
    assert len(found) <= most


def test_the_search_beats_best_fit():
    rng = random.Random(2)
    # Triplets that fill a sequence exactly; best fit seldom finds them all.
    sizes = []
    for _ in range(40):
        a, b = rng.randrange(1100, 1500), rng.randrange(1100, 1500)
        sizes += [a, b, 4096 - a - b]
    plain = packing.best_fit(list(range(len(sizes))), sizes, 4096, [])
    found = packing.evolve(sizes, 4096, 1)
    assert sorted(i for b in found for i in b) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in b) <= 4096 for b in found)
    assert packing.fitness(found, sizes, 4096) >= packing.fitness(plain, sizes, 4096)


def test_crossover_keeps_injected_sequences_and_every_piece():
    sizes, rng = [4096, 2000, 2096, 3000, 1000, 96, 4000], random.Random(3)
    one, two = [[0], [1], [2, 4], [3], [5, 6]], [[0], [1, 2], [3, 4, 5], [6]]
    for _ in range(20):
        child = packing.crossover(one, two, sizes, 4096, rng)
        assert sorted(i for b in child for i in b) == list(range(7))
        assert all(sum(sizes[i] for i in b) <= 4096 for b in child)


def test_similar_pairs_among_many_texts_from_one_template(spark, monkeypatch):
    # One order that is one region leaves most of the pairs to their rare shingles.
    monkeypatch.setattr(near_duplicates, "ORDERS", 1)
    monkeypatch.setattr(near_duplicates, "PREFIX", 0)
    # Every text shares most words with all others; two in a row are just similar enough, or just not.
    rng = random.Random(11)
    template, rows = plain.prose(rng, 70), []
    for pair in range(90):
        own = plain.prose(rng, 50)
        changed = 16 if pair % 3 else 18
        rows += [(2 * pair, " ".join(template + own)),
                 (2 * pair + 1, " ".join(template + own[:-changed] + plain.prose(rng, changed)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    expected = plain.near_duplicates(rows)
    assert sum(not kept for _, _, kept in expected.values()) == 60
    found = near_duplicates.near_duplicates(docs, neighbours=1).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected

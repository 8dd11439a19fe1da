"""The corpus pipeline, stage by stage, on documents made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

WORDS = {"en": "the of and house water walk green under letter morning garden winter story little river".split(),
         "de": "der und haus wasser gehen unter brief morgen garten winter geschichte klein fluss strasse nicht".split()}
# "_id", "spans" and "Version" clash with names that stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _id string, spans int, Version string"


def prose(lang: str, seed: int, n: int = 120) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(n))


@pytest.fixture(scope="module")
def made(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    item = prose("en", 1000, 20)
    key = "AKIA" + "Q" * 16   # a made-up key
    texts = [(i, prose("en" if i % 2 else "de", i)) for i in range(40)]
    texts += [(50, texts[1][1]), (51, texts[2][1] + " ende"), (52, f"{prose('en', 52)} {item} {prose('en', 53)}"),
              (53, f"{prose('en', 54)} {key} {prose('en', 55)}"), (54, None), (55, ""), (56, "12 ½ %"), (None, prose("en", 56))]
    texts.append(texts[3])
    rows = [(i, t, None if i == 5 else "de" if t and "und" in t.split() else "en", "s", len(t or ""), f"k{i}", 7, "v") for i, t in texts]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, key


def test_each_stage_does_its_part_and_keeps_clean_documents(spark, made):
    folder, key = made
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for name, stage in pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns, name
        assert docs.exceptAll(before).count() == {"language identification": 1, "secret masking": 1}.get(name, 0), name
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
    clean = {*range(40), 53, None}
    assert set(ids[0]) == clean | {50, 51, 52} and ids[0].count(3) == 2
    assert sorted(ids[1], key=str) == sorted(clean | {52}, key=str)
    assert set(ids[2]) == set(ids[3]) == clean
    masked = docs.filter("doc_id = 53").first()
    assert key not in masked.text and masked.n_chars == len(masked.text) and (masked._id, masked.spans) == ("k53", 7)
    assert docs.filter("doc_id = 5").first().lang == "en"


def test_the_whole_run_packs_what_the_stages_kept(spark, made):
    packed = pipeline.run(spark, made[0]).collect()
    assert {r.doc_id for r in packed} == {*range(40), 53, None}
    assert max(r.offset + r.length for r in packed) <= 4096


def test_an_empty_table_runs_through(spark, made):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        docs = stage(spark, docs, made[0])
    assert docs.count() == 0

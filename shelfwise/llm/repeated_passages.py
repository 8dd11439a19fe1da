"""Removal of passages that already appear in an earlier document.

Every run of ``WINDOW`` words is a window.  A word goes when a window covering
it also starts in a document with a smaller id.  Windows are counted exactly
without writing each one out:

1. Consecutive windows that share a minimiser (the smallest hash among their
   ten-word runs) form one stretch of text.
2. Equal windows have equal minimisers, so only stretches whose minimiser
   turns up in several documents go on, each as one packed string, to the
   bucket of that minimiser.
3. A bucket sorts its windows and keeps the first document of each.  Buckets
   with very many stretches (a passage in a large share of all documents) are
   spread by window over all tasks instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import fields, find_words, shingles, text_slices
from shelfwise.sources.tables import table_path

WINDOW = 50      # words that count as a passage
ANCHOR = 10      # words of a minimiser
BUCKET = 1000    # stretches that one task sorts together at most


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size:])


def _stretches(window: int, anchor: int):
    """Runs of windows with one minimiser: first word and number of windows."""
    out = fields("anchor:long doc_id:long version:long start:int windows:int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words = find_words(batch.column("text"))
            runs, first = shingles(words, words.hashes(), anchor)
            if len(runs) < window - anchor + 1:
                continue
            least = _sliding_minimum(runs, window - anchor + 1)
            counts = np.maximum(words.counts - window + 1, 0)
            row = np.repeat(np.arange(batch.num_rows), counts)
            word = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = least[first[row] + word]
            if not len(keys):
                continue
            new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])])
            at = np.flatnonzero(new)
            rows = pa.array(row[at])
            yield pa.RecordBatch.from_arrays([
                pa.array(keys[at].view(np.int64)), batch.column("doc_id").take(rows),
                batch.column("version").take(rows), pa.array(word[at].astype(np.int32)),
                pa.array(np.diff(np.append(at, len(keys))).astype(np.int32))], schema=out)

    return run


def _packed(window: int):
    out = fields("anchor:long crowded:boolean doc_id:long version:long start:int windows:int packed:binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            rows = []
            for doc, version, text, parts in zip(*(batch.column(c).to_pylist()
                                                   for c in ("doc_id", "version", "text", "parts"))):
                words = text.encode().split()
                rows += [(p["anchor"], p["crowded"], doc, version, p["start"], p["windows"],
                          b" ".join(words[p["start"]: p["start"] + p["windows"] + window - 1])) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return run


def _windows(packed: bytes, window: int) -> Iterator[bytes]:
    """Every window of a packed string, as the bytes of its words."""
    gaps = np.flatnonzero(np.frombuffer(packed, np.uint8) == 32).tolist()
    begins, ends = [0, *(g + 1 for g in gaps)], [*gaps, len(packed)]
    return (packed[a:b] for a, b in zip(begins, ends[window - 1:]))


def _sort_bucket(rows: list[tuple], window: int) -> list[tuple]:
    """Windows of one bucket that an earlier document has: runs of them."""
    found, whole, single = [], None, []
    for packed, doc, version, start, windows in sorted(rows):
        if whole is None or packed != whole[0]:
            whole = packed, doc
        if doc > whole[1]:  # the same stretch is in an earlier document
            found.append((doc, version, start, windows))
        else:
            single.append((doc, version, start, packed))
    if len(single) > 1:
        order = sorted((w, doc, i, at) for i, (doc, _, _, packed) in enumerate(single)
                       for at, w in enumerate(_windows(packed, window)))
        text, owner = None, None
        for w, doc, i, at in order:
            if w != text:
                text, owner = w, doc
            elif doc > owner:
                found.append((doc, single[i][1], single[i][2] + at, 1))
    return found


_RANGES = "doc_id:long version:long start:int windows:int"


def _ranges(rows: list[tuple]) -> pa.RecordBatch:
    out = fields(_RANGES)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)


def _sorted_buckets(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, rows, found = None, [], []
        for batch in batches:
            for anchor, *row in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor", "packed", "doc_id", "version", "start", "windows"))):
                if anchor != bucket:
                    found += _sort_bucket(rows, window)
                    bucket, rows = anchor, []
                rows.append(tuple(row))
            if found:
                yield _ranges(found)
                found = []
        found = _sort_bucket(rows, window)
        if found:
            yield _ranges(found)

    return run


def _hashed_windows(window: int):
    out = fields("window:binary doc_id:long version:long start:int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, "packed")):
            rows = [(hashlib.blake2b(w, digest_size=16).digest(), doc, version, start + at)
                    for packed, doc, version, start in zip(*(batch.column(c).to_pylist() for c in (
                        "packed", "doc_id", "version", "start")))
                    for at, w in enumerate(_windows(packed, window))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return run


def _without_ranges(window: int):
    out = fields("doc_id:long n_words:long n_removed:long kept_text:string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            totals, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                words = (text or "").encode().split()
                totals.append(len(words))
                if ranges:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, [r["start"] for r in ranges], 1)
                    np.add.at(change, [r["start"] + r["windows"] + window - 1 for r in ranges], -1)
                    words = [w for w, n in zip(words, np.cumsum(change).tolist()) if not n]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], schema=out)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, bucket: int = BUCKET) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts
    in a document with a smaller id.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns, per
    input row, ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``: the
    words left, joined by single spaces.  All windows are judged on the input.
    The first document with a passage keeps it, also where the passage repeats
    inside it.  Null texts have no words.  Rows that share an id are never
    measured against each other, and rows without an id are returned whole and
    take nothing from others.  An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text"))
    stretches = texts.filter("doc_id is not null").mapInArrow(
        _stretches(window, min(ANCHOR, window)), "anchor long, doc_id long, version long, start int, windows int")
    shared = stretches.groupBy("anchor").agg(
        F.min("doc_id").alias("lowest"), F.max("doc_id").alias("highest"), F.count(F.lit(1)).alias("n")).filter(
        "lowest < highest").select("anchor", (F.col("n") > bucket).alias("crowded"))
    parts = stretches.join(shared, "anchor").groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("anchor", "crowded", "start", "windows")).alias("parts"))
    packed = texts.join(parts, ["doc_id", "version"]).mapInArrow(
        _packed(window),
        "anchor long, crowded boolean, doc_id long, version long, start int, windows int, packed binary")

    columns = ["doc_id", "version", "start", "windows"]
    ranges_schema = "doc_id long, version long, start int, windows int"
    sorted_out = packed.filter("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        _sorted_buckets(window), ranges_schema)
    crowded = packed.filter("crowded")
    first = crowded.groupBy("packed").agg(F.min("doc_id").alias("owner"))
    owned = crowded.join(first, "packed")
    windows = owned.filter("doc_id = owner").mapInArrow(
        _hashed_windows(window), "window binary, doc_id long, version long, start int")
    owners = windows.groupBy("window").agg(F.min("doc_id").alias("owner"))
    spread = owned.filter("doc_id > owner").select(columns).unionByName(
        windows.join(owners, "window").filter("doc_id > owner").select(
            "doc_id", "version", "start", F.lit(1).alias("windows")))

    ranges = sorted_out.unionByName(spread).groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "windows")).alias("ranges"))
    return texts.join(ranges, ["doc_id", "version"], "left").select("doc_id", "text", "ranges").mapInArrow(
        _without_ranges(window), "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document, as word counts and a digest of its text."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

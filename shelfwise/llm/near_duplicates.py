"""Near-duplicate documents by a forest of sorted MinHash signatures.

Documents are linked when their sets of five-word shingles overlap by at least
three quarters (Jaccard similarity), and groups are the connected components.

1. Every document gets a MinHash signature; documents with the same shingle
   set are represented by the smallest id.
2. The signatures are sorted in several orders, each starting at another
   value.  Neighbours that share a prefix are candidates.  In a sparse region
   the shared prefix is short and everything in it is compared; in a crowded
   one each document meets its nearest neighbours, which share a longer one.
   Estimated similarity well below the limit is enough here.
3. Documents of a crowded region may miss a partner that stands further away.
   Two sets that overlap enough always share one of their rarest shingles, so
   these documents also meet through those, however many there are.  A link
   at the very limit is missed in some 48 of a million cases, where its
   signatures differ far more than the sets do.
4. Within a rough cluster, the full shingle sets are compared exactly, in
   blocks of bounded size, and only links that join two groups are returned:
   a group of thousands of copies never becomes a table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.words import find_words, fields, mix, shingles, text_slices
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import table_path

SIGNATURE = 96      # MinHash values per document
ORDERS = 16         # sorted orders of a signature
PREFIX = 2          # values that neighbours share at least
NEIGHBOURS = 1024   # compared before a document in a crowded region
COUNTERS = 1 << 16  # counts that tell common shingles from rare ones
BLOCK = 1024        # documents of a cluster compared in one task at a time
MARKS = 1 << 25     # bits that tell which texts are needed again (4 MB)

_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def _signatures(width: int):
    out = fields("doc_id:long version:long n_shingles:long set_a:long set_b:long signature:binary labels:binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words = find_words(batch.column("text"))
            runs, first = shingles(words, words.hashes(lower=True), width)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            values = np.zeros((batch.num_rows, SIGNATURE), dtype=np.uint64)
            if len(full):
                for k, seed in enumerate(_SEEDS):
                    values[full, k] = np.minimum.reduceat(runs * seed, first[full])
            count = np.zeros(batch.num_rows, dtype=np.int64)
            keys = np.zeros((batch.num_rows, 2), dtype=np.uint64)
            for r in full:
                distinct = np.unique(runs[first[r]: first[r + 1]])
                count[r] = len(distinct)
                keys[r] = distinct.sum(), mix(distinct).sum()
            values = mix(values)
            small = (values & np.uint64(255)).astype(np.uint8)
            labels = (values >> np.uint64(32)).astype(">u4")
            keys = keys.view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("version"), pa.array(count), pa.array(keys[:, 0]), pa.array(keys[:, 1]),
                pa.array([x.tobytes() for x in small], pa.binary()),
                pa.array([x.tobytes() for x in labels], pa.binary())], schema=out)

    return run


def _sorted_neighbours(limit: int, reach: int | None = None):
    """Links between similar neighbours in sorted order; of each region that
    shares a prefix, only those that join two groups seen so far.

    With ``reach``, a document meets only that many before it.  The documents of
    a region with more than that follow as rows with ``region`` and no ``b``."""
    out = fields("a:long b:long region:long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        region, size, ids, rows, groups = None, 0, None, None, None
        for batch in batches:
            found: list[tuple[int, int]] = []
            crowded: list[np.ndarray] = []
            keys = batch.column("region").to_numpy()
            docs = batch.column("id").to_numpy()
            signs = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            several = np.diff(cuts) > 1
            several[[0, -1]] = True  # may go on in another batch
            for j in np.flatnonzero(several):
                lo, hi = cuts[j], cuts[j + 1]
                if keys[lo] != region:
                    region, size, ids, rows, groups = keys[lo], 0, docs[:0], signs[:0], docs[:0]
                before, size = size, size + hi - lo
                if hi - lo == 1 and not len(ids):
                    ids, rows, groups = docs[lo:hi], signs[lo:hi], docs[lo:hi]
                    continue
                seen = len(ids)
                ids, rows = np.concatenate([ids, docs[lo:hi]]), np.concatenate([rows, signs[lo:hi]])
                groups = np.concatenate([groups, docs[lo:hi]])
                for i in range(seen, len(ids)):
                    start = max(0, i - reach) if reach else 0
                    near = start + np.flatnonzero((rows[start:i] == rows[i]).sum(1) >= limit)
                    if len(near):
                        joined, at = np.unique(groups[near], return_index=True)
                        found += [(ids[i], ids[near[x]]) for x in at]
                        groups[np.isin(groups, joined)] = groups[i]
                if reach and size > reach:
                    new = ids[seen if before > reach else 0:]
                    crowded.append(np.stack([new, np.full(len(new), region)], axis=1))
                    ids, rows, groups = ids[-reach:], rows[-reach:], groups[-reach:]
            if found:
                pairs = np.array(found, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 0]), pa.array(pairs[:, 1]), pa.nulls(len(pairs), pa.int64())], schema=out)
            if crowded:
                marks = np.concatenate(crowded)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks[:, 0]), pa.nulls(len(marks), pa.int64()), pa.array(marks[:, 1])], schema=out)

    return run


def _texts_of(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Join the texts of the ``chosen`` ids to them.

    Mostly few texts are needed again.  A bitmap of fixed size, with one bit set
    for each chosen id, keeps nearly all others out of the shuffle."""

    def mark(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(MARKS)) + 1

    marks = chosen.groupBy(F.bitmap_bucket_number(mark("id")).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(mark("id"))).alias("bits"))
    place = F.bitmap_bit_position(mark("doc_id")).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.shiftright(place, 3) + 1, F.lit(1))), 16, 10).cast("int")
    needed = texts.join(F.broadcast(marks), F.bitmap_bucket_number(mark("doc_id")) == F.col("part")).filter(
        F.getbit(byte, place % 8) == 1).select("doc_id", "text")
    return needed.join(chosen, F.col("doc_id") == F.col("id")).select(*chosen.columns, "text")


def _shingle_counts(width: int):
    """How many documents have shingles of each counter."""
    out = fields("counter:long n:long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in (s for b in batches for s in text_slices(b)):
            words = find_words(batch.column("text"))
            runs, first = shingles(words, words.hashes(lower=True), width)
            for a, b in zip(first[:-1], first[1:]):
                total += np.bincount((np.unique(runs[a:b]) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], schema=out)

    return run


def _rare_shingles(width: int, percent: int, counts: np.ndarray):
    """The rarest shingles of every document, so many that two documents which
    are similar enough have one in common."""
    out = fields("shingle:long id:long cluster:long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words = find_words(batch.column("text"))
            runs, first = shingles(words, words.hashes(lower=True), width)
            rare = []
            for a, b in zip(first[:-1], first[1:]):
                known = np.unique(runs[a:b])
                order = np.lexsort((known, counts[(known % np.uint64(COUNTERS)).astype(np.int64)]))
                rare.append(known[order[: len(known) - -(-percent * len(known) // 100) + 1]])
            at = pa.array(np.repeat(np.arange(len(rare)), [len(r) for r in rare]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(rare).view(np.int64)), batch.column("id").take(at),
                 batch.column("cluster").take(at)], schema=out)

    return run


def _distant_links(texts: DataFrame, sets: DataFrame, crowded: DataFrame, rough: DataFrame, limit: int, percent: int,
                   width: int) -> DataFrame:
    """Links between the rough clusters of crowded regions, found through rare
    shingles.  A region that is one cluster already has nothing left to find."""
    placed = crowded.join(rough, "id", "left").select("id", "region", F.coalesce("component", "id").alias("cluster"))
    several = placed.groupBy("region").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).filter(
        "low < high")
    open_docs = placed.join(several, "region", "left_semi").select("id", "cluster").distinct().checkpoint()
    open_texts = _texts_of(texts, open_docs)

    counts = np.zeros(COUNTERS, dtype=np.int64)
    for row in (open_texts.mapInArrow(_shingle_counts(width), "counter long, n long")
                .groupBy("counter").agg(F.sum("n").alias("n")).collect()):  # at most COUNTERS rows
        counts[row["counter"]] = row["n"]
    rare = open_texts.mapInArrow(_rare_shingles(width, percent, counts), "shingle long, id long, cluster long")
    shared = rare.groupBy("shingle").agg(
        F.min("cluster").alias("low"), F.max("cluster").alias("high"), F.count(F.lit(1)).alias("n")).filter(
        "low < high").select("shingle", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    # Every two blocks of the documents with one shingle meet in a region of their own.
    meet = rare.join(shared, "shingle").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "id", F.xxhash64("shingle", F.least("block", "other"), F.greatest("block", "other")).alias("region"))
    return (meet.join(sets.select("id", "signature"), "id").repartition("region").sortWithinPartitions("region", "id")
            .mapInArrow(_sorted_neighbours(limit), "a long, b long, region long").select("a", "b"))


def _shingle_sets(width: int):
    out = fields("id:long cluster:long blocks:long shingles:binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words = find_words(batch.column("text"))
            runs, first = shingles(words, words.hashes(lower=True), width)
            sets = [np.unique(runs[a:b]).tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("id", "cluster", "blocks")] + [pa.array(sets, pa.binary())], schema=out)

    return run


def _exact_links(percent: int):
    """Compare the sets of two blocks (or of one with itself)."""
    out = fields("a:long b:long")

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        side = table.column("block").to_numpy()
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        order = np.lexsort((ids, sizes))
        ids, side, sizes = ids[order], side[order], sizes[order]
        _, codes = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
        first = np.concatenate([[0], np.cumsum(sizes)])
        present = np.zeros(int(codes.max()) + 1, dtype=np.int64)
        groups, found, two = np.arange(len(ids)), [], side.min() != side.max()
        for i in range(1, len(ids)):
            # Sorted by size: smaller sets below three quarters of this size cannot match.
            start = int(np.searchsorted(sizes[:i], -(-percent * sizes[i] // 100)))
            if start == i or (groups[start:i] == groups[i]).all():
                continue
            present[codes[first[i]: first[i + 1]]] = 1
            common = np.add.reduceat(present[codes[first[start]: first[i]]], first[start:i] - first[start])
            present[codes[first[i]: first[i + 1]]] = 0
            near = 100 * common >= percent * (sizes[start:i] + sizes[i] - common)
            if two:
                near &= side[start:i] != side[i]
            near = start + np.flatnonzero(near)
            joined, at = np.unique(groups[near], return_index=True)
            found += [(ids[i], ids[near[j]]) for j, g in zip(at, joined) if g != groups[i]]
            groups[np.isin(groups, joined)] = groups[i]
        pairs = np.array(found, dtype=np.int64).reshape(-1, 2)
        return pa.table([pairs[:, 0], pairs[:, 1]], schema=out)

    return run


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Group documents whose shingle sets have Jaccard similarity of at least
    ``percent`` / 100, over whole texts, ignoring the case of A-Z.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns, per
    input row, ``doc_id``, ``version`` (a hash of the text, which tells rows with
    one id apart), ``n_shingles``, ``component_id`` (the smallest id of
    the group) and ``kept`` (true for that document).  A text of one to four
    words is one shingle.  Null, empty and blank texts have no shingles and are
    groups of their own.  Repeated rows get equal results; different texts
    under one id count as parts of one document.  Rows without an id
    are grouped by their text; they are kept only where no row of their group
    has an id.  An empty table gives an empty result.

    ``neighbours`` is how many documents one meets in a sorted order; it moves
    work between the two searches and limits neither.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("version"),
                        F.col("text").cast("string").alias("text"))
    signed = texts.mapInArrow(
        _signatures(width), "doc_id long, version long, n_shingles long, set_a long, set_b long, signature binary, "
                            "labels binary")
    signed = signed.checkpoint()

    sets = signed.filter("n_shingles > 0").groupBy("n_shingles", "set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.first("labels").alias("labels"))
    step = 4 * (SIGNATURE // ORDERS)
    orders = [F.struct(F.xxhash64(F.lit(t), F.substring("labels", t * step + 1, 4 * PREFIX)).alias("region"),
                       F.substring("labels", t * step + 1 + 4 * PREFIX, 16).alias("rest")) for t in range(ORDERS)]
    forest = sets.filter("id is not null").select("id", "signature", F.explode(F.array(*orders)).alias("o")).select(
        "o.region", "o.rest", "id", "signature")
    # Four standard errors of the estimate below the limit.
    share = percent / 100
    limit = int(SIGNATURE * (share - 4 * (share * (1 - share) / SIGNATURE) ** 0.5))
    near = (forest.repartition("region").sortWithinPartitions("region", "rest", "id")
            .mapInArrow(_sorted_neighbours(limit, neighbours), "a long, b long, region long").checkpoint())
    rough = connected_components(near.filter("b is not null").select("a", "b"))
    crowded = near.filter("b is null").select(F.col("a").alias("id"), "region")
    if not crowded.isEmpty():
        distant = _distant_links(texts, sets, crowded, rough, limit, percent, width)
        rough = connected_components(rough.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(distant))

    blocks = rough.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = rough.join(blocks, "component").select("id", F.col("component").alias("cluster"), "blocks")
    compared = _texts_of(texts, members).mapInArrow(
        _shingle_sets(width), "id long, cluster long, blocks long, shingles binary").withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "id", "shingles")
    links = compared.groupBy("cluster", "low", "high").applyInArrow(_exact_links(percent), "a long, b long")
    groups = connected_components(links)

    named = sets.join(groups, "id", "left").select(
        "n_shingles", "set_a", "set_b", F.coalesce("component", "id").alias("component_id"))
    with_words = signed.filter("n_shingles > 0").join(named, ["n_shingles", "set_a", "set_b"]).select(
        "doc_id", "version", "n_shingles", "component_id")
    without = signed.filter("n_shingles = 0").select("doc_id", "version", "n_shingles", F.col("doc_id").alias("component_id"))
    return with_words.unionByName(without).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(table_path(tables_dir, "documents"))).drop("version")

"""Ranked lexical search: the best documents for each of many query texts.

Scores follow BM25 in whole numbers: rare terms weigh more, repeated ones less
and less, and long documents count their terms for less.

Documents are reduced to the terms that any query has.  A bitmap of fixed size
sorts out nearly all other terms while texts are read; an exact join with the
query terms weights the rest.  Blocks of documents then meet blocks of queries.
Within a pair of blocks, each document gets a bitmap of the query's terms that
it has, and documents with the same bitmap form a group.  Groups are scored in
order of the highest score that their terms allow, until no group left can
reach the best documents found.  Each pair returns only its best few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import Words, fields, text_bytes, text_slices
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import table_path

BITS = 22                       # the bitmap of query terms has 2^22 places: half a megabyte
DOCUMENT_BLOCK, QUERY_BLOCK = 16384, 2048
AT_ONCE = 64                    # documents scored before the bound is tested again

# Letters and digits of ASCII and all other characters, seen as UTF-8 bytes.
_TERM_BYTE = np.array([b >= 128 or bytes([b]).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# --- terms ---------------------------------------------------------------------------------------

def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term of a text column."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _TERM_BYTE[data]
    begins = inside[:-1] & ~np.concatenate([[False], inside[:-2]])
    finish = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]
    finish[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    rows = np.searchsorted(offsets, starts, "right") - 1
    words = Words(data, starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets), offsets)
    return words.hashes().view(np.int64), rows


def _place(terms: np.ndarray) -> np.ndarray:
    return terms & (2**BITS - 1)


def _counted(wanted: np.ndarray | None):
    """Per row: its id, number of terms, and different terms with their counts;
    with ``wanted``, only terms whose place is set in that bitmap."""
    out = fields("id:long n:long").append(pa.field("terms", pa.list_(pa.int64()))).append(pa.field("counts", pa.list_(pa.int32())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            terms, rows = _terms(batch.column("text"))
            sizes = np.bincount(rows, minlength=len(batch))
            if wanted is not None:
                asked = (wanted[_place(terms) >> 3] >> (_place(terms) & 7).astype(np.uint8)) & 1 == 1
                terms, rows = terms[asked], rows[asked]
            order = np.lexsort((terms, rows))
            terms, rows = terms[order], rows[order]
            new = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])])[:len(terms)])
            first = np.searchsorted(rows[new], np.arange(len(batch) + 1)).astype(np.int32)
            counts = np.diff(np.append(new, len(terms))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.ListArray.from_arrays(pa.array(first), pa.array(terms[new])),
                 pa.ListArray.from_arrays(pa.array(first), pa.array(counts, pa.int32()))], schema=out)

    return run


def count_terms(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``id, n, terms, counts`` for rows with ``id`` and ``text``."""
    return texts.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _counted(wanted), "id long, n long, terms array<long>, counts array<int>")


def _bitmap(terms: DataFrame) -> np.ndarray:
    """The places of all query terms; at most 2^16 rows reach the driver."""
    place = F.col("term").bitwiseAND(2**BITS - 1)
    words = terms.groupBy(F.shiftright(place, 6).alias("w")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))).alias("bits")).collect()
    out = np.zeros(2**BITS // 64, np.int64)
    for r in words:
        out[r["w"]] = r["bits"]
    return out.view(np.uint8)


# --- one pair of blocks --------------------------------------------------------------------------

def _groups(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number per set of present terms for each column, and a column of each."""
    packed = np.packbits(found, axis=0)
    padded = np.zeros((-(-len(packed) // 8) * 8, packed.shape[1]), np.uint8)
    padded[:len(packed)] = packed
    masks = np.ascontiguousarray(padded.T).view(np.uint64)
    _, first, group = np.unique(masks[:, 0] if masks.shape[1] == 1 else masks, axis=0, return_index=True, return_inverse=True)
    return group.ravel(), first


def _best_documents(count: int):
    def run(queries: pa.Table, docs: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(docs):
            docs = docs.sort_by("id")
            ids, length = docs.column("id").to_numpy(), docs.column("m").to_numpy()
            lists = docs.column("terms").combine_chunks()
            lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
            tf = docs.column("counts").combine_chunks()
            tf = pa.concat_arrays(tf.chunks) if isinstance(tf, pa.ChunkedArray) else tf
            terms, counts = lists.flatten().to_numpy(), tf.flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy()))
            order = np.argsort(terms, kind="stable")
            terms, counts, owner = terms[order], counts[order], owner[order]
            for q in queries.to_pylist():
                asked = np.array(q["terms"], np.int64)
                weights = np.array(q["weights"], np.int64)
                a, b = np.searchsorted(terms, asked, "left"), np.searchsorted(terms, asked, "right")
                used = np.flatnonzero(b > a)
                if len(used):
                    best = _search([(owner[a[i]:b[i]], counts[a[i]:b[i]]) for i in used], weights[used], length, count)
                    out += [(np.array([q["query"]]), ids[[d]], np.array([s])) for s, d in best]
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(["query", "doc_id", "score"], columns)})

    return run


def _part(tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term's occurrences are worth in a document, below a million."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * length)


def _search(postings: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, length: np.ndarray,
            count: int) -> list[tuple[int, int]]:
    """The ``count`` best ``(score, document)``; earlier documents win ties."""
    tf = np.zeros((len(postings), len(length)), np.int64)
    for i, (docs, counts) in enumerate(postings):
        tf[i, docs] = counts
    some = np.flatnonzero(tf.any(axis=0))
    tf, length = tf[:, some], length[some]
    group, first = _groups(tf > 0)
    # A group can't score above its terms' highest counts in its shortest document.
    shortest = np.full(len(first), length.max())
    np.minimum.at(shortest, group, length)
    bound = weights @ np.where(tf[:, first] > 0, _part(tf.max(axis=1)[:, None], shortest), 0)
    members = np.argsort(-bound[group], kind="stable")
    limits = bound[group[members]]
    best: list[tuple[int, int]] = []
    at, step = 0, AT_ONCE
    while at < len(members) and (len(best) < count or limits[at] >= best[-1][0]):
        end = int(np.searchsorted(-limits, -limits[min(at + step, len(members)) - 1], "right"))  # whole groups
        here = members[at:end]
        scores = weights @ _part(tf[:, here], length[here])
        good = np.flatnonzero(scores > 0)
        if len(good) > count:
            good = good[scores[good] >= np.partition(scores[good], -count)[-count]]
        best += zip(scores[good].tolist(), some[here[good]].tolist())
        best = sorted(best, key=lambda x: (-x[0], x[1]))[:count]
        at, step = end, 2 * step
    return best


# --- on Spark ------------------------------------------------------------------------------------

def search_documents(docs: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """Rank all documents for each query.

    Takes ``doc_id, text`` and ``item_id, text``; returns ``item_id, rank,
    doc_id, score`` with each query's ``count`` best documents, highest score
    first and equal scores by id, fewer if fewer have a score above 0.  Terms
    are runs of characters other than ASCII signs and white space, A-Z in lower
    case.

    Each row of ``docs`` is a document of its own, repeated rows too; rows
    without an id are left out.  Equal rows of ``queries`` count once, and
    queries that share an id are ranked together as one longer query.  Null
    and empty texts have no terms.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    asked = count_terms(queries.select(F.col("item_id").alias("id"), "text").distinct()).filter("id IS NOT NULL")
    asked = asked.select(F.col("id").alias("query"), F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy(
        "query", F.col("t.terms").alias("term")).agg(F.sum("t.counts").alias("times")).checkpoint()
    wanted = _bitmap(asked.select("term").distinct())
    known = count_terms(docs.select(F.col("doc_id").alias("id"), "text").filter("id IS NOT NULL"), wanted).filter("n > 0").checkpoint()
    n_docs, n_terms = known.agg(F.count(F.lit(1)), F.sum("n")).first()
    have = known.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1))).cast("long") * F.col("times")
    weighted = asked.join(have, "term").groupBy("query").agg(F.collect_list(F.struct("term", weight.alias("w"))).alias("t")).select(
        "query", F.col("t.term").alias("terms"), F.col("t.w").alias("weights"))

    n_queries = asked.select("query").distinct().count()
    wide = max(1, -(-n_queries // QUERY_BLOCK))
    deep = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_docs // DOCUMENT_BLOCK))
    length = F.lit(25) + F.expr(f"(75 * n * {n_docs}L) div {n_terms or 1}L")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = weighted.withColumn("q", F.pmod(F.xxhash64("query"), F.lit(wide)).cast("int")).withColumn("d", each(deep))
    right = known.filter(F.size("terms") > 0).select("id", "terms", "counts", length.alias("m")).withColumn(
        "d", F.pmod(F.xxhash64("id"), F.lit(deep)).cast("int")).withColumn("q", each(wide))
    found = left.groupBy("q", "d").cogroup(right.groupBy("q", "d")).applyInArrow(
        _best_documents(count), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count).select(
        F.col("query").alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return search_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                            spark.read.parquet(table_path(tables_dir, "benchmark")))

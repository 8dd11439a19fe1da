"""Hard negatives for training embedding models, by exact integer products.

A good negative scores almost as high with an anchor as a true match, but not
higher.  Scores must therefore be exact and every row must be compared.  The
products run as float32 matrix multiplications in a residue number system: the
integer components are reduced modulo several small primes, each product is
taken modulo each prime without rounding, and the Chinese remainder theorem
gives the signed 64-bit score.

Anchors and rows are dealt into blocks, and each pair of blocks is one group
of a cogrouped function, so no side is broadcast and memory is bounded by two
blocks.  Each group returns only its best few rows an anchor.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

SCALE = 256
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)   # their product is over 2^64
DEPTH = 1024        # components summed at once: 1024 * 125^2 is under 2^24, where float32 is exact
ANCHOR_BLOCK, ROW_BLOCK = 8192, 65536
TILE = 2_000_000    # scores held at once


# --- exact products ------------------------------------------------------------------------------

def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    """Components modulo ``prime``, centred on 0."""
    half = prime // 2
    return (np.mod(x + half, prime) - half).astype(np.float32)


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products of two int64 matrices of row vectors; each must fit
    into 64 bits.  A shorter side counts as padded with zeros."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    norms = [float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1)).max(initial=0)) for x in (left, right)]
    bound = 2 * norms[0] * norms[1] * 1.001 + 2
    count = next((n for n in range(1, len(PRIMES)) if math.prod(PRIMES[:n]) > bound), len(PRIMES))
    digits: list[np.ndarray] = []
    total = np.zeros((len(left), len(right)), np.int64)
    for n, p in enumerate(PRIMES[:count]):
        a, b = _residues(left, p), _residues(right, p)
        rest = np.zeros(total.shape, np.float32)
        for k in range(0, width, DEPTH):
            rest = np.fmod(rest + np.fmod(a[:, k:k + DEPTH] @ b[:, k:k + DEPTH].T, np.float32(p)), np.float32(p))
        # Mixed radix: the digit of this prime is what the earlier ones leave.
        digit = rest.astype(np.int64)
        if digits:
            known = reduce(lambda s, i: s + digits[i] * (math.prod(PRIMES[:i]) % p), range(n), 0)
            digit = (digit - known) * pow(math.prod(PRIMES[:n]), -1, p)
        digit = np.mod(digit + p // 2, p) - p // 2
        digits.append(digit)
        # Wraps modulo 2^64, which the end result doesn't notice.
        total += digit * np.uint64(math.prod(PRIMES[:n]) % 2**64).astype(np.int64)
    return total


# --- one pair of blocks --------------------------------------------------------------------------

def _matrix(table: pa.Table) -> np.ndarray:
    """Vectors as rows of integers, shorter ones padded with zeros."""
    column = table.column("vector").combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    values = np.floor(SCALE * column.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _tiles(anchors: pa.Table, rows: pa.Table):
    """Scores of some anchors at a time with all rows, which are in order of id."""
    a, r = _matrix(anchors), _matrix(rows)
    step = max(1, TILE // max(1, len(r)))
    for k in range(0, len(a), step):
        yield slice(k, k + step), exact_products(a[k:k + step], r)


def _best_of_label(count: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        own, kinds = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        out: list[tuple[np.ndarray, ...]] = []
        for part, scores in _tiles(anchors, rows) if len(anchors) and len(rows) else ():
            fit = (labels == kinds[part, None]) & (ids != own[part, None])
            for i, row in enumerate(fit):
                at = np.flatnonzero(row)
                s = scores[i, at]
                if len(at) > count:
                    near = s >= np.partition(s, -count)[-count]
                    at, s = at[near], s[near]
                best = np.argsort(-s, kind="stable")[:count]
                out.append((np.full(len(best), own[part][i]), ids[at[best]], s[best]))
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return run


def _best_in_windows(count: int, low: int):
    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
        own, kinds = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        wanted = anchors.column("positives").to_pylist()
        out: list[tuple[np.ndarray, ...]] = []
        for part, scores in _tiles(anchors, rows) if len(anchors) and len(rows) else ():
            for i, row in enumerate(labels != kinds[part, None]):
                # With a negative score no row can be in the window.
                tops = [(p["id"], p["score"]) for p in wanted[part][i] if p["score"] >= 0]
                if not tops:
                    continue
                floors = [-(-low * score // 100) for _, score in tops]
                at = np.flatnonzero(row & (scores[i] >= min(floors)) & (scores[i] <= max(s for _, s in tops)))
                order = np.argsort(-scores[i, at], kind="stable")
                at, s = at[order], scores[i, at[order]]
                for (positive, top), floor in zip(tops, floors):
                    a = int(np.searchsorted(-s, -top, "left"))
                    b = min(a + count, int(np.searchsorted(-s, -floor, "right")))
                    if b > a:
                        n = b - a
                        out.append((np.full(n, own[part][i]), np.full(n, positive), ids[at[a:b]], np.full(n, top), s[a:b]))
        return _table(out, ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    return run


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table({n: pa.array(c.astype(np.int64)) for n, c in zip(names, columns)})


# --- on Spark ------------------------------------------------------------------------------------

def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that can be compared.

    Left out are rows with a null id, label, vector or component, with an
    infinite or undefined component, or so long that a score would not fit into
    64 bits.  Rows that share an id count once, with the smallest label and
    vector.
    """
    x = F.col("vector")
    square = F.aggregate(x, F.lit(0.0), lambda s, v: s + F.pow(F.floor(v.cast("double") * SCALE).cast("double"), 2))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                             F.col("embedding").alias("vector"))
    sound = rows.filter("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").filter(
        ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double")) > 2.0**31))).filter(square < 2.0**62)
    return sound.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("r")).select("vec_id", "r.label", "r.vector")


def _paired(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int):
    """Every anchor meets every row in exactly one group ``(a, r)``."""
    spark = rows.sparkSession
    wide = max(1, -(-n_anchors // ANCHOR_BLOCK))
    deep = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // ROW_BLOCK))

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    return (anchors.withColumn("a", block(wide)).withColumn("r", each(deep)).groupBy("a", "r").cogroup(
        rows.withColumn("r", block(deep)).withColumn("a", each(wide)).groupBy("a", "r")))


def mine_hard_negatives(embeddings: DataFrame, is_anchor: str = "vec_id % 100 = 0", positives: int = 5,
                        negatives: int = 5, low: int = 80) -> DataFrame:
    """For each anchor and each of its best matches, the best wrong rows.

    Takes ``vec_id, label, embedding``; components count as ``floor(256 * x)``
    and a score is their inner product.  Higher scores come first, then smaller
    ids.  An anchor's positives are its first ``positives`` other rows of the
    same label.  Its negatives for a positive are the first ``negatives`` rows
    of other labels whose score is from ``low`` percent of the positive's score
    up to all of it.  Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, with fewer rows where fewer fit.

    See ``usable_vectors`` for rows that take no part and for repeated ids.
    Vectors of unequal length are compared as if padded with zeros.  An empty
    table, or one without anchors, gives an empty result.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = usable_vectors(embeddings).checkpoint()
    anchors = rows.filter(is_anchor)
    n_anchors, n_rows = rows.agg(F.count_if(F.expr(is_anchor)), F.count(F.lit(1))).first()

    def first(df: DataFrame, by: list[str], score: str, key: str, n: int) -> DataFrame:
        order = Window.partitionBy(*by).orderBy(F.desc(score), key)
        return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)

    near = _paired(anchors, rows, n_anchors, n_rows).applyInArrow(
        _best_of_label(positives), "anchor_id long, positive_id long, positive_score long")
    best = first(near, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    asked = anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id").checkpoint()
    wrong = _paired(asked, rows, n_anchors, n_rows).applyInArrow(
        _best_in_windows(negatives, low),
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return first(wrong, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")

"""Benchmark items inside training documents, by MinHash containment.

An item counts as contained when a document has at least three quarters of its
distinct five-word shingles, however long the document is.  Items fall into
partitions by the size of their shingle set.  A partition's largest possible
set decides how many MinHash values each of its items needs as a signature:
one more than the shingles that a contained item may lack, so that at least
one of them is in every document that contains the item.  Documents that hold
a signature shingle are candidates, and the full sets decide.

Everything runs as built-in column functions over one scan of the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import table_path

WIDTH = 5
PERCENT = 75
SHINGLES_AT_ONCE = 500_000  # of benchmark items that are broadcast together: some ten megabytes

_SPACE = r"[\x20\x09-\x0D]+"


def _word_hashes(text: str) -> Column:
    words = F.filter(F.split(F.lower(F.col(text)), _SPACE), lambda w: w != "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def _shingle(hashes: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(hashes, at + k) for k in range(width)])


def _shingle_set(hashes: Column, width: int) -> Column:
    starts = F.sequence(F.lit(0), F.size(hashes) - width)
    return F.array_distinct(F.transform(starts, lambda i: _shingle(hashes, i, width)))


def item_signatures(items: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Shingle set, size partition and signature of each benchmark item.

    An item of fewer than ``width`` words has its whole sequence as its one
    shingle; ``width`` in the result is the length of its shingles.  Items
    without words are left out.
    """
    sized = items.select("item_id", _word_hashes("text").alias("w")).filter(F.size("w") > 0).withColumn(
        "width", F.least(F.size("w"), F.lit(width)))
    by_width = F.array()
    for n in range(width, 0, -1):
        by_width = _shingle_set(F.col("w"), n) if n == width else F.when(
            F.col("width") == n, _shingle_set(F.col("w"), n)).otherwise(by_width)
    # Widths that do not apply are never evaluated: ``sequence`` needs at least that many words.
    sets = sized.select("item_id", "width", F.when(F.col("width") <= width, by_width).alias("shingles"))
    sets = sets.withColumn("partition", F.floor(F.log2(F.size("shingles"))))
    largest = (F.pow(F.lit(2), F.col("partition") + 1) - 1).cast("int")
    values = (largest - F.ceil(largest * percent / 100) + 1).cast("int")
    ranked = F.array_sort(F.transform("shingles", lambda s: F.struct(F.xxhash64(s, F.lit(7)), s.alias("s"))))
    return sets.withColumn("signature", F.slice(ranked, F.lit(1), values)["s"])


def find_contained_items(docs: DataFrame, items: DataFrame, width: int = WIDTH,
                         percent: int = PERCENT) -> DataFrame:
    """Pairs of documents and benchmark items contained in them.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns ``doc_id``, ``version`` (a
    hash of the document's text, which tells rows with one id apart),
    ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``,
    one row a pair.  Words are compared in lower case.  Null, empty and blank
    texts contain nothing and are contained in nothing.  Benchmarks too large
    to broadcast are searched block by block.
    """
    signed = item_signatures(items.select("item_id", F.col("text").cast("string").alias("text")), width, percent)
    totals = signed.groupBy("width").agg(F.sum(F.size("shingles")).alias("n")).collect()
    hashed = docs.select("doc_id", F.xxhash64("text").alias("version"),
                         _word_hashes("text").alias("w"))
    found = None
    for n_words, total in sorted((r["width"], r["n"]) for r in totals):
        starts = F.when(F.size("w") >= n_words, F.sequence(F.lit(0), F.size("w") - n_words))
        runs = hashed.select("*", F.explode(starts).alias("at"))
        runs = runs.withColumn("shingle", _shingle(F.col("w"), F.col("at"), n_words))
        blocks = -(-total // SHINGLES_AT_ONCE)
        for block in range(blocks):
            part = signed.filter((F.col("width") == n_words) & (F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block))
            part = part.withColumn("item_set", F.xxhash64("shingles"))
            keys = part.select("item_id", "item_set", F.explode("signature").alias("shingle"))
            sets = part.select("item_set", "shingles").distinct()
            near = runs.join(F.broadcast(keys), "shingle").join(F.broadcast(sets), "item_set")
            shared = F.size(F.array_intersect("shingles", _shingle_set(F.col("w"), n_words)))
            pairs = near.select("doc_id", "version", "item_id", F.size("shingles").alias("item_shingles"),
                                shared.alias("shared_shingles"))
            found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        found = hashed.limit(0).select(
            "doc_id", "version", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
            F.size("w").alias("item_shingles"), F.size("w").alias("shared_shingles"))
    return found.filter(100 * F.col("shared_shingles") >= percent * F.col("item_shingles")).distinct().withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    items = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return find_contained_items(docs, items).drop("version")

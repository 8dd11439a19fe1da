"""Title similarity by trigram Jaccard, exact over all titles.

A title's trigram set comes from :func:`shelfwise.functions.columns.trigrams`.
Pairs are judged where they meet, inside the join: first by size, then by
*signatures* (256 bits, one set by each trigram), and only what is left by the
exact score.  A bit that one set has and the other lacks stands for a trigram
missing there, so signatures never rule out a pair that belongs in the result.
Candidates are therefore neither written nor shuffled.

Which pairs meet differs.  Duplicate titles use *prefix filtering*, which is
exact: order trigrams globally from rarest to most common; if two sets have
Jaccard similarity >= t, then each set's first ``|A| - ceil(t*|A|) + 1``
trigrams in that order share at least one trigram, their rarest common one.
Probes have a low threshold, at which that saves nothing; they meet every title.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import trigrams
from shelfwise.session import checkpoint_dir

_EPS = 1e-9
SIGNATURE = ("s0", "s1", "s2", "s3")
GROUP = 1_000            # books with the same trigrams that are compared as one, at most
TOKEN_SETS = 20_000      # sets with one trigram that meet in one task, about
BROADCAST_PROBES = 50_000


def _sets(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, grams, n) of texts with a trigram; grams sorted, so equal sets compare equal."""
    return df.select(F.col(id_col).alias("id"), F.array_sort(trigrams(text_col)).alias("grams")).withColumn(
        "n", F.size("grams")).filter("n > 0")


def _signed(sets: DataFrame) -> DataFrame:
    """With the signature of ``grams``, as four numbers of 64 bits."""
    return sets.select("*", *[F.expr(
        f"aggregate(grams, 0L, (s, g) -> s | if(pmod(hash(g), 4) = {i}, shiftleft(1L, shiftright(hash(g), 2)), 0L))")
        .alias(s) for i, s in enumerate(SIGNATURE)])


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _share(similarity):
    """What part of their trigrams, counted together, two sets of this similarity have in common."""
    return similarity / (1 + similarity)


def _may_reach(share: Column) -> Column:
    """False only if sizes and signatures of ``a`` and ``b`` rule out this share in common."""
    def lacking(x: str, y: str) -> Column:
        bits = [F.bit_count(F.col(f"{x}_{s}").bitwiseAND(F.bitwise_not(f"{y}_{s}"))) for s in SIGNATURE]
        return bits[0] + bits[1] + bits[2] + bits[3]

    na, nb = F.col("a_n"), F.col("b_n")
    least = share * (na + nb) - F.lit(_EPS)
    return (F.least(na, nb) >= least) & (na - lacking("a", "b") >= least) & (nb - lacking("b", "a") >= least)


def _jaccard(common: Column) -> Column:
    return F.size(common) / (F.col("a_n") + F.col("b_n") - F.size(common))


def title_similarity(books: DataFrame, probes: DataFrame, threshold: float = 0.3, k: int = 5,
                     probe_id: str = "probe_id", probe_text: str = "title") -> DataFrame:
    """Top ``k`` books per probe by trigram Jaccard similarity >= ``threshold``,
    ranked by similarity descending then ``book_id``.

    Part of the books is ranked first.  The ``k``-th of them is a bound that the
    final ``k`` reach too, so of all books only those at or above it are ranked."""
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    spark = books.sparkSession
    checkpoint_dir(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    titles = _side(_signed(_sets(books, "book_id", "title").repartition(tasks)), "b").checkpoint()
    asked = _side(_signed(_sets(probes, probe_id, probe_text)), "a").checkpoint()
    few = asked.count() <= BROADCAST_PROBES
    similarity = _jaccard(F.array_intersect("a_grams", "b_grams"))
    w = Window.partitionBy("probe_id").orderBy(F.col("similarity").desc(), F.col("book_id").asc())

    def best(titles: DataFrame, asked: DataFrame, wanted: Callable[[Column], Column]) -> DataFrame:
        near = _may_reach(F.col("a_share")) & F.exists(F.array(similarity), wanted)
        return titles.join(F.broadcast(asked) if few else asked, near).select(
            F.col("a_id").alias("probe_id"), F.col("b_id").alias("book_id"), similarity.alias("similarity")).withColumn(
            "rank", F.row_number().over(w)).filter(F.col("rank") <= k)

    part = math.ceil(math.sqrt(titles.count()) / 10) or 1
    bounds = best(titles.filter(F.pmod(F.xxhash64("b_id"), F.lit(part)) == 0),
                  asked.withColumn("a_share", F.lit(_share(threshold))), lambda s: s >= threshold).filter(
        F.col("rank") == k).select("probe_id", F.col("similarity").alias("bound"), F.col("book_id").alias("bound_id")).checkpoint()
    asked = asked.join(bounds, F.col("a_id").eqNullSafe(F.col("probe_id")), "left").drop("probe_id").withColumn(
        "bound", F.coalesce("bound", F.lit(threshold))).withColumn("a_share", _share(F.col("bound"))).checkpoint()
    tied = F.col("bound_id").isNull() | F.col("b_id").isNull() | (F.col("b_id") <= F.col("bound_id"))
    return best(titles, asked, lambda s: (s > F.col("bound")) | (s == F.col("bound")) & tied).select(
        "probe_id", F.col("rank").cast("int").alias("rank"), "book_id", "similarity")


def _groups(books: DataFrame) -> DataFrame:
    """(gid, n, grams, ids): up to about ``GROUP`` books with the same trigrams."""
    sets = _sets(books, "book_id", "title").checkpoint()
    large = sets.groupBy("grams").count().filter(F.col("count") > GROUP).select(
        "grams", F.ceil(F.col("count") / GROUP).alias("parts"))
    return sets.join(large, "grams", "left").groupBy(
        "grams", "n", F.coalesce(F.pmod(F.xxhash64("id"), "parts"), F.lit(0)).alias("part")).agg(
        F.collect_list(F.struct("id")).alias("ids")).drop("part").withColumn("gid", F.monotonically_increasing_id()).checkpoint()


def _prefix_length(share: float) -> Column:
    """``n - ceil(share * n) + 1``: tokens to keep so that two sets sharing at
    least ``share * n`` tokens must meet in the kept ones."""
    return (F.col("n") - F.ceil(F.col("n") * F.lit(share) - F.lit(_EPS)) + 1).cast("int")


def duplicate_titles(books: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every pair of books (``book_id_a < book_id_b``) whose titles have
    trigram similarity >= ``threshold``."""
    if threshold <= 0:
        raise ValueError("threshold must be positive")
    spark = books.sparkSession
    checkpoint_dir(spark)
    groups = _groups(books)
    tokens = groups.select("gid", F.explode("grams").alias("gram"))
    # Numbered from the rarest trigram to the most common one.
    order = tokens.groupBy("gram").agg(F.count(F.lit(1)).alias("f")).orderBy("f", "gram").withColumn(
        "tok", F.monotonically_increasing_id()).checkpoint()
    ranked = tokens.join(order, "gram").groupBy("gid").agg(F.array_sort(F.collect_list("tok")).alias("toks"))
    sets = _signed(groups).drop("grams").join(ranked, "gid").checkpoint()
    # A common trigram's sets are dealt over several tasks: one side is split, the other one copied.
    common = F.broadcast(order.filter(F.col("f") > TOKEN_SETS).select("tok", F.ceil(F.col("f") / TOKEN_SETS).alias("parts")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def meeting(side: str, share: float, part: Column) -> DataFrame:
        met = sets.withColumn("tok", F.explode(F.slice("toks", F.lit(1), _prefix_length(share)))).join(common, "tok", "left")
        return _side(met.withColumn("part", part).drop("parts"), side).repartition(tasks, f"{side}_tok", f"{side}_part")

    # Jaccard >= t means at least t*|A| shared tokens, and for |B| <= |A| at
    # least 2t/(1+t)*|B|.  So the larger set A probes with its t-prefix and
    # the smaller set B is indexed by its shorter 2t/(1+t)-prefix; each
    # unordered pair is looked at in that one orientation only.
    parts = F.coalesce("parts", F.lit(1))
    a = meeting("a", threshold, F.pmod(F.col("gid"), parts))
    b = meeting("b", 2 * threshold / (1 + threshold), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    smaller = (F.col("b_n") < F.col("a_n")) | ((F.col("b_n") == F.col("a_n")) & (F.col("b_gid") < F.col("a_gid")))
    pairs = a.join(b, (F.col("a_tok") == F.col("b_tok")) & (F.col("a_part") == F.col("b_part")) & smaller
                   & _may_reach(F.lit(_share(threshold))))
    # Each pair counts once, at the rarest trigram that it shares.
    scored = F.transform(F.filter(F.array(F.array_intersect("a_toks", "b_toks")), lambda common: (
        _jaccard(common) >= threshold) & (F.get(common, F.lit(0)) == F.col("a_tok"))), _jaccard)
    across = pairs.select(F.explode(scored).alias("similarity"), "a_ids", "b_ids").select(
        "similarity", F.explode("a_ids.id").alias("x"), "b_ids").select(
        "similarity", "x", F.explode("b_ids.id").alias("y")).filter((F.col("similarity") < 1) | (F.col("x") != F.col("y")))
    within = groups.filter(F.size("ids") > 1).select("ids", F.explode("ids.id").alias("x")).select(
        F.lit(1.0).alias("similarity"), "x", F.explode("ids.id").alias("y")).filter("x < y")
    return across.unionByName(within).select(
        F.least("x", "y").alias("book_id_a"), F.greatest("x", "y").alias("book_id_b"), "similarity")


_GRAMS = r"""
words AS (SELECT {id} AS id, unnest(regexp_split_to_array(lower({text}), '[^\p{{L}}\p{{N}}]+')) AS word FROM {src}),
pos AS (SELECT id, word, unnest(range(1, length(word) + 2)) AS i FROM words WHERE word <> ''),
{name} AS (SELECT DISTINCT id, substr('  ' || word || ' ', i, 3) AS tri FROM pos),
{name}_n AS (SELECT id, count(*) AS n FROM {name} GROUP BY id)
"""

# Reference SQL (DuckDB dialect): trigram sets and an exact join on shared
# trigrams over all pairs; tests compare the operator with it.
DUPLICATE_TITLES_SQL = "WITH " + _GRAMS.format(id="book_id", text="title", src="books", name="g") + """,
inter AS (SELECT a.id AS x, b.id AS y, count(*) AS k FROM g a JOIN g b ON a.tri = b.tri AND a.id < b.id
          GROUP BY 1, 2)
SELECT x AS book_id_a, y AS book_id_b, k / (na.n + nb.n - k) AS similarity
FROM inter JOIN g_n na ON na.id = x JOIN g_n nb ON nb.id = y
WHERE k / (na.n + nb.n - k) >= 0.8
"""

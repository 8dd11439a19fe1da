"""Category hierarchy: transitive closure, breadcrumb paths and roll-ups.

Categories form an adjacency list (each row names its parent).  The closure
is computed by path doubling: after round ``i`` every category knows all its
ancestors up to distance ``2**i``, so a hierarchy of depth ``d`` needs about
``log2(d)`` rounds of one join and one aggregation.
Each round is checkpointed to the shared checkpoint folder to keep lineage
short.  Parent cycles are legal in the raw data; the rounds stop as soon as
no new (category, ancestor) pair appears, which always happens because each
category has a single parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def category_closure(categories: DataFrame) -> DataFrame:
    """Every (category_id, ancestor_id, depth, cyclic).

    ``depth`` is the fewest parent steps (0 for the category itself).  A
    parent id that matches no category ends the walk.  ``cyclic`` is true
    for every row of a category whose walk runs into a parent cycle.
    """
    spark = categories.sparkSession
    checkpoint_dir(spark)
    nodes = categories.select(F.col("category_id").alias("c")).filter(F.col("c").isNotNull()).distinct()
    edges = (
        categories.filter(F.col("parent_category_id").isNotNull() & F.col("category_id").isNotNull())
        .select(F.col("category_id").alias("c"), F.col("parent_category_id").alias("a"))
        .join(nodes.withColumnRenamed("c", "a"), "a", "left_semi")
        .distinct()
        .withColumn("d", F.lit(1))
    )
    reach = edges.checkpoint()          # (c, a, d): ancestors within k steps, fewest steps d >= 1
    k = 1
    size = reach.count()
    while size:
        # The ancestor at exactly k steps is the pair with d == k: on a walk
        # that has not closed a cycle it is seen there first; on one that has,
        # every ancestor is already known and nothing is lost.
        frontier = reach.filter(F.col("d") == k).select("c", F.col("a").alias("m"))
        further = frontier.join(reach.withColumnRenamed("c", "m"), "m").select(
            "c", "a", (F.col("d") + k).alias("d"))
        grown = reach.unionByName(further).groupBy("c", "a").agg(F.min("d").alias("d")).checkpoint()
        new_size = grown.count()
        k *= 2
        reach = grown
        if new_size == size:
            break
        size = new_size
    on_cycle = reach.filter(F.col("c") == F.col("a")).select(F.col("c").alias("a")).distinct()
    cyclic = reach.join(on_cycle, "a", "left_semi").select("c").distinct().withColumn("cyclic", F.lit(True))
    pairs = reach.filter(F.col("c") != F.col("a")).unionByName(
        nodes.select("c", F.col("c").alias("a"), F.lit(0).alias("d")))
    return pairs.join(cyclic, "c", "left").select(
        F.col("c").alias("category_id"), F.col("a").alias("ancestor_id"),
        F.col("d").cast("int").alias("depth"), F.coalesce("cyclic", F.lit(False)).alias("cyclic"))


def category_paths(categories: DataFrame, closure: DataFrame | None = None,
                   separator: str = " > ") -> DataFrame:
    """Breadcrumb from the root (or the last existing ancestor) down to each
    category; NULL path and depth for categories caught in a cycle."""
    closure = closure if closure is not None else category_closure(categories)
    names = categories.select(F.col("category_id").alias("ancestor_id"), "category_name")
    steps = closure.join(names, "ancestor_id", "left").select(
        "category_id", "cyclic", F.struct(F.col("depth"), F.col("category_name")).alias("s"))
    agg = steps.groupBy("category_id").agg(
        F.max("cyclic").alias("cyclic"), F.sort_array(F.collect_list("s"), asc=False).alias("ss"))
    return agg.select(
        "category_id",
        F.when(~F.col("cyclic"), F.array_join(F.transform("ss", lambda s: s["category_name"]), separator)).alias("path"),
        F.when(~F.col("cyclic"), (F.size("ss") - 1)).cast("int").alias("depth"),
    )


def category_paths_with_missing_parents(categories: DataFrame) -> DataFrame:
    """Breadcrumbs that flag where the walk to the root met a missing parent.

    ``stopped_at`` is the last category found and ``missing_parent_id`` the
    parent id that matches nothing; both are NULL for categories below a true
    root, and everything is NULL for those caught in a cycle.
    """
    categories = categories.dropDuplicates(["category_id"])
    closure = category_closure(categories).checkpoint()
    tops = closure.filter(~F.col("cyclic")).groupBy("category_id").agg(F.max_by("ancestor_id", "depth").alias("top"))
    breaks = categories.filter(F.col("parent_category_id").isNotNull()).select(
        F.col("category_id").alias("top"), F.col("parent_category_id").alias("missing_parent_id"))
    stops = tops.join(breaks, "top").select("category_id", F.col("top").alias("stopped_at"), "missing_parent_id")
    return category_paths(categories, closure).join(stops, "category_id", "left")


def category_rollup(categories: DataFrame, books: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Titles and copies per category, counting all descendant categories.

    Books are first totalled per category, so the join with the closure sees
    one row per category rather than one per book.
    """
    closure = closure if closure is not None else category_closure(categories)
    per_cat = books.filter(F.col("category_id").isNotNull()).groupBy("category_id").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(F.coalesce("total_copies", F.lit(0))).alias("copies"))
    rolled = closure.join(per_cat, "category_id").groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.sum("titles").alias("titles"), F.sum("copies").alias("copies"))
    return categories.select("category_id").distinct().join(rolled, "category_id", "left").select(
        "category_id", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))


def category_loan_rollup(categories: DataFrame, books: DataFrame, loans: DataFrame,
                         closure: DataFrame | None = None) -> DataFrame:
    """Loans per category including all descendant categories.  Loans are
    counted per book first, so a bestseller adds one partial count."""
    closure = closure if closure is not None else category_closure(categories)
    per_book = loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    per_cat = per_book.join(books.select("book_id", "category_id").filter(F.col("category_id").isNotNull()),
                            "book_id").groupBy("category_id").agg(F.sum("n").alias("n"))
    rolled = closure.join(per_cat, "category_id").groupBy(F.col("ancestor_id").alias("category_id")).agg(
        F.sum("n").alias("loans"))
    return categories.select("category_id").distinct().join(rolled, "category_id", "left").select(
        "category_id", F.coalesce("loans", F.lit(0)).cast("bigint").alias("loans"))


# Reference SQL (DuckDB dialect); a recursive walk with a visited list, so it
# terminates on cycles.  Tests compare the operators with it.

_WALK = """
WITH RECURSIVE walk(c, a, d, seen) AS (
  SELECT category_id, category_id, 0, [category_id] FROM categories
  UNION ALL
  SELECT w.c, p.category_id, w.d + 1, list_append(w.seen, p.category_id)
  FROM walk w JOIN categories cur ON cur.category_id = w.a
  JOIN categories p ON p.category_id = cur.parent_category_id
  WHERE NOT list_contains(w.seen, p.category_id)
),
loops AS (
  SELECT DISTINCT w.c FROM walk w JOIN categories cur ON cur.category_id = w.a
  WHERE cur.parent_category_id IS NOT NULL AND list_contains(w.seen, cur.parent_category_id)
),
closure AS (
  SELECT c AS category_id, a AS ancestor_id, CAST(min(d) AS INTEGER) AS depth,
         c IN (SELECT c FROM loops) AS cyclic
  FROM walk GROUP BY c, a
)
"""

CATEGORY_CLOSURE_SQL = _WALK + "SELECT category_id, ancestor_id, depth, cyclic FROM closure"

CATEGORY_PATHS_SQL = _WALK + """
SELECT cl.category_id,
       CASE WHEN bool_or(cl.cyclic) THEN NULL
            ELSE string_agg(n.category_name, ' > ' ORDER BY cl.depth DESC) END AS path,
       CASE WHEN bool_or(cl.cyclic) THEN NULL ELSE CAST(count(*) - 1 AS INTEGER) END AS depth
FROM closure cl JOIN categories n ON n.category_id = cl.ancestor_id
GROUP BY cl.category_id
"""

CATEGORY_ROLLUP_SQL = _WALK + """
SELECT c.category_id, CAST(count(DISTINCT b.book_id) AS BIGINT) AS titles,
       CAST(coalesce(sum(coalesce(b.total_copies, 0)), 0) AS BIGINT) AS copies
FROM categories c
LEFT JOIN closure cl ON cl.ancestor_id = c.category_id
LEFT JOIN books b ON b.category_id = cl.category_id
GROUP BY c.category_id
"""

CATEGORY_LOAN_ROLLUP_SQL = _WALK + """
SELECT c.category_id, CAST(count(l.loan_id) AS BIGINT) AS loans
FROM categories c
LEFT JOIN closure cl ON cl.ancestor_id = c.category_id
LEFT JOIN books b ON b.category_id = cl.category_id
LEFT JOIN loans l ON l.book_id = b.book_id
GROUP BY c.category_id
"""

"""Approximate statistics for very large loan histories and logs.

These trade exactness for one cheap pass: sketches merge map-side, so no
task ever sees more than its own partition of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_borrowers_approx(loans: DataFrame, size: int = 14) -> DataFrame:
    """Estimated distinct borrowers per calendar month, from HyperLogLog
    sketches of ``2**size`` registers (the set of months is exact)."""
    return loans.filter(F.col("loan_date").isNotNull()).groupBy(F.trunc("loan_date", "month").alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("member_id", size)), F.lit(0)).cast("double")
        .alias("borrowers_estimate"))


def loan_duration_quantiles_approx(loans: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of days on loan per year
    of ``loan_date``, over returned loans with a non-negative duration.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most ``1/accuracy``; ``n`` is exact.
    """
    days = F.datediff("return_date", "loan_date")
    q = F.percentile_approx(days, [0.5, 0.9, 0.99], accuracy)
    return (
        loans.filter(F.col("return_date").isNotNull() & (F.col("return_date") >= F.col("loan_date")))
        .groupBy(F.year("loan_date").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("year", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                F.col("q")[2].cast("int").alias("p99"))
    )


def hot_books_approx(log: DataFrame, min_share: float = 0.01, floor_share: float = 0.005) -> DataFrame:
    """Books drawing at least ``min_share`` of all logged transactions, and
    none below ``floor_share``.

    A sketch estimates the number of distinct transactions, and the cut lies
    halfway between the two shares, far outside the sketch's error.  A book's
    raw rows, replays included, are at least its transactions, so only books
    with enough raw rows get an exact distinct count.  These are few however
    long the log is, so every task gets them, and a bestseller's rows need not
    meet in one task.
    """
    rows = log.filter(F.col("book_id").isNotNull()).select("book_id", "log_id")
    total = rows.agg(F.hll_sketch_estimate(F.hll_sketch_agg("log_id", 14))).first()[0] or 0
    cut = F.lit(total * (min_share + floor_share) / 2)
    candidates = rows.groupBy("book_id").agg(F.count(F.lit(1)).alias("raw")).filter(F.col("raw") >= cut)
    return rows.join(F.broadcast(candidates), "book_id", "left_semi").groupBy("book_id").agg(
        F.countDistinct("log_id").cast("double").alias("est_transactions")).filter(F.col("est_transactions") >= cut)

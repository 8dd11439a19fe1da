"""Gap-free numbering of rows within groups, safe for very large groups.

``row_number()`` over a window sends every row of a group to one task, which
fails when one group (one bestseller's hold queue, one whole batch of new
keys) holds a large share of the data.  Here rows are range-partitioned on
(group, order) instead, so a big group is spread over many partitions in
order; each partition numbers its rows locally, and per-(partition, group)
counts -- at most one row per group and partition -- give every partition
the offset to add.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir


def number_rows(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group in ``order``.

    ``order`` must make rows of a group totally ordered (end it with a key)
    for the numbering to be deterministic.  The range-partitioned rows are
    checkpointed to the shared checkpoint folder so that both uses of the
    local numbering see the same rows even if a task is re-run.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in group_cols] + list(order)
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    checkpoint_dir(spark)
    ranged = ranged.checkpoint()
    firsts = ranged.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    f = firsts.alias("_f")
    r = ranged.alias("_r")
    cond = [F.col("_r._pid") == F.col("_f._pid")] + [
        F.col(f"_r.{c}").eqNullSafe(F.col(f"_f.{c}")) for c in group_cols]
    out = r.join(f, cond).select(
        "_r.*", (F.col("_r._mid") - F.col("_f._first") + 1 + F.col("_f._before")).alias(name))
    return out.drop("_pid", "_mid")

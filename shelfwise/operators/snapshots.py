"""What changed between two snapshots of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import key_text
from shelfwise.model import TableSpec


def snapshot_changes(old: DataFrame, new: DataFrame, spec: TableSpec) -> DataFrame:
    """An audit entry for every key that one snapshot lacks or that differs.

    Returns ``entity, entity_id, action, changed_columns, old_values,
    new_values``; values are JSON objects of whole rows, NULL where there is no
    row.  Rows are identified by their primary key, and exact repeats count
    once.  Values compare exactly, and two NULLs are equal.

    Only keys and a 128-bit digest of each row are shuffled to find the
    differences; whole rows are fetched for changed keys alone.
    """
    key, columns = list(spec.key), spec.column_names
    values = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    digest = F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *reversed(values)).alias("b"))

    def side(df: DataFrame, name: str) -> DataFrame:
        other = "_new" if name == "_old" else "_old"
        empty = F.lit(None).cast("struct<a:bigint,b:bigint>")
        return df.select(*key, digest.alias(name), empty.alias(other)).select(*key, "_old", "_new")

    changed = side(old, "_old").unionByName(side(new, "_new")).groupBy(*key).agg(
        F.min("_old").alias("_old"), F.min("_new").alias("_new")).filter(~F.col("_old").eqNullSafe(F.col("_new")))

    def rows(df: DataFrame, name: str) -> DataFrame:
        d, c = df.withColumn("_d", digest).alias("d"), changed.filter(F.col(name).isNotNull()).alias("c")
        same = [F.col(f"d.{k}").eqNullSafe(F.col(f"c.{k}")) for k in key] + [F.col("d._d") == F.col(f"c.{name}")]
        one = d.join(c, same, "left_semi").dropDuplicates(key)
        return one.select(*key, F.struct(*columns).alias(name))

    o, n = rows(old, "_old").alias("o"), rows(new, "_new").alias("n")
    both = o.join(n, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in key], "full").select(
        *[F.coalesce(f"o.{k}", f"n.{k}").alias(k) for k in key], "_old", "_new")
    differing = F.concat_ws(",", *[F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), F.lit(c)) for c in columns])
    action = F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE").otherwise("UPDATE")

    def text(name: str):
        return F.when(F.col(name).isNotNull(), F.to_json(name, {"ignoreNullFields": "false"}))

    return both.select(
        F.lit(spec.name).alias("entity"), key_text(key).alias("entity_id"), action.alias("action"),
        F.when(action == "UPDATE", differing).alias("changed_columns"), text("_old").alias("old_values"),
        text("_new").alias("new_values"))

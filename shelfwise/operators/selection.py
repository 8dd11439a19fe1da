"""Choosing rows that satisfy key rules and references together.

Most rows collide with nothing and refer to rows that exist.  Whole rows are
therefore never shuffled here: keys are aggregated first, and what is joined
back to the rows are the few colliding values and missing parents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import collated
from shelfwise.model import TableSpec
from shelfwise.operators.checks import hold_target
from shelfwise.session import checkpoint_dir


def fingerprint(columns: list[str]) -> Column:
    """A 64-bit digest of a row's values; NULL counts as a value of its own."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c).isNull(), F.col(c))])


def _collisions(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """``(pos, rule, value)`` for rows that share a value of a key rule."""
    rules: list[tuple[str, Column]] = [("primary_key", F.struct(*spec.key) if len(spec.key) > 1 else F.col(spec.key[0]))]
    rules += [(f"unique:{c}", F.col(c)) for c in spec.unique]
    rules += [(f"unique_ci:{c}", collated(c)) for c in spec.unique_ci]
    if spec.name == "reservations" and "copy_id" in spec.column_names:
        rules.append(("unique:member_target", hold_target()))
    parts = []
    for name, value in rules:
        keyed = rows.select("_pos", value.alias("_v")).filter(F.col("_v").isNotNull())
        shared = keyed.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_group")).filter("_n > 1")
        parts.append(keyed.join(shared, "_v").select("_pos", F.lit(name).alias("_rule"), "_group"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def later_duplicates(rows: DataFrame, spec: TableSpec, row_id: str) -> DataFrame:
    """Ids of the rows that share a key or unique value with an earlier kept row.

    Rows come in order of primary key, then of their values.  As if taken one
    by one, a row counts only if it is kept itself.  This is settled in rounds
    over the colliding rows alone: a row that is first in all its groups is
    kept, others of these groups go, until none is left; one or two rounds
    are the rule.
    """
    checkpoint_dir(rows.sparkSession)
    pos = F.struct(*spec.key, fingerprint(spec.column_names).alias("_f"), F.col(row_id).alias("_id"))
    open_ = _collisions(rows.withColumn("_pos", pos), spec).checkpoint()
    gone = open_.select("_pos").limit(0)
    while not open_.isEmpty():
        # A row that leads all its groups is kept, which settles these groups.
        first = open_.groupBy("_rule", "_group").agg(F.min("_pos").alias("_first"))
        leads = open_.join(first, ["_rule", "_group"]).groupBy("_pos").agg(F.every(F.col("_pos") == F.col("_first")).alias("_kept"))
        seen = open_.join(leads, "_pos")
        settled = seen.groupBy("_rule", "_group").agg(F.some("_kept").alias("_settled"))
        met = seen.join(settled, ["_rule", "_group"]).groupBy("_pos").agg(F.some("_settled").alias("_decided"), F.first("_kept").alias("_kept"))
        seen = open_.join(met, "_pos").checkpoint()
        gone = gone.unionByName(seen.filter("_decided AND NOT _kept").select("_pos"))
        open_ = seen.filter("NOT _decided").select("_pos", "_rule", "_group")
    return gone.select(F.col("_pos._id").alias(row_id)).distinct()


def _without_root(rows: DataFrame, key: str, parent: str) -> DataFrame:
    """Keys of rows whose chain of parents within ``rows`` ends at a missing
    one.  Each round doubles the distance looked ahead; rows in or above a
    cycle miss nothing and stay."""
    nodes = rows.select(F.col(key).alias("id"), F.col(parent).alias("up")).distinct()
    known = nodes.select(F.col("id").alias("up"), F.lit(True).alias("known"))
    state = nodes.join(known, "up", "left").select(
        "id", "up", (F.col("up").isNotNull() & F.col("known").isNull()).alias("bad")).checkpoint()
    bad = state.filter("bad").count()
    while bad:
        above = state.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("bad").alias("worse"))
        state = state.join(above, "up", "left").select(
            "id", F.col("next").alias("up"), (F.col("bad") | F.coalesce("worse", F.lit(False))).alias("bad")).checkpoint()
        before, bad = bad, state.filter("bad").count()
        if bad == before:
            break
    return state.filter("bad").select("id")


def broken_references(rows: DataFrame, spec: TableSpec, kept: dict[str, DataFrame], row_id: str) -> DataFrame:
    """Ids of the rows with a reference to a row that is not kept.

    ``kept`` has the final rows of all other tables that ``spec`` refers to, so
    rejection has already spread as far as them; within the table it spreads
    here."""
    checkpoint_dir(rows.sparkSession)
    out = rows.select(row_id).limit(0)
    outer = [fk for fk in spec.foreign_keys if fk.parent != spec.name]
    for fk in outer:
        asked = rows.select(F.col(fk.column).alias("_ref")).filter("_ref IS NOT NULL").distinct()
        missing = asked.join(kept[fk.parent].select(F.col(fk.parent_column).alias("_ref")), "_ref", "left_anti")
        out = out.unionByName(rows.join(missing, F.col(fk.column) == F.col("_ref"), "left_semi").select(row_id))
    for fk in spec.foreign_keys:
        if fk.parent == spec.name:
            left = rows.join(out, row_id, "left_anti")
            bad = _without_root(left, fk.parent_column, fk.column)
            out = out.unionByName(rows.join(bad, F.col(fk.parent_column) == F.col("id"), "left_semi").select(row_id))
    return out.distinct()

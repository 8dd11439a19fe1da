"""Merging entities that were entered more than once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import collated
from shelfwise.model import TABLES, references_to


def same_value_groups(df: DataFrame, key: str, column: str) -> DataFrame:
    """``(old_key, new_key)``: rows that share a value with a smaller key, and
    the smallest such key.

    Values compare ignoring case, accents and trailing spaces; NULL and blank
    values identify nobody.  Only the keys of groups are aggregated, so a value
    that very many rows share is no heavier than others.
    """
    named = df.select(F.col(key).alias("old_key"), collated(column).alias("_v")).filter(
        F.col("old_key").isNotNull() & (F.trim(F.col(column)) != F.lit("")))
    groups = named.groupBy("_v").agg(F.min("old_key").alias("new_key"), F.max("old_key").alias("_last")).filter(
        F.col("_last") > F.col("new_key"))
    return named.join(groups, "_v").filter(F.col("old_key") > F.col("new_key")).select("old_key", "new_key").distinct()


def merge_rows(tables: Mapping[str, DataFrame], table: str, mapping: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge rows of ``table`` into others, many into one.

    ``mapping`` has ``old_key`` and ``new_key``; no new key may itself be merged
    away.  Rows with an old key go, and every reference to one, in any table of
    ``tables``, names the new key instead; nothing else changes.  Returns the
    new tables and, per merged key, the rows that changed hands:
    ``old_key, new_key`` and a count named after each referencing table.
    """
    key = TABLES[table].key[0]
    new = {table: tables[table].join(mapping, F.col(key) == F.col("old_key"), "left_anti")}
    report = mapping
    for child, fk in references_to(table):
        if child not in tables:
            continue
        df = new.get(child, tables[child])
        moved = F.coalesce(F.col("new_key"), F.col(fk.column)).alias(fk.column)
        new[child] = df.join(mapping, F.col(fk.column) == F.col("old_key"), "left").select(
            *[moved if c == fk.column else F.col(c) for c in df.columns])
        held = tables[child].groupBy(F.col(fk.column).alias("old_key")).agg(F.count(F.lit(1)).alias(child))
        report = report.join(held, "old_key", "left").fillna(0, [child])
    return new, report

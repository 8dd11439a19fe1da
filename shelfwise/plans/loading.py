"""Jobs that bring raw tables into a database: text exports into typed tables,
and raw tables into a set of rows that a database accepts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.columns import key_text
from shelfwise.model import TABLES, TableSpec, load_order, spec
from shelfwise.operators.checks import violation_counts
from shelfwise.operators.selection import broken_references, later_duplicates
from shelfwise.operators.writes import failed_rules
from shelfwise.session import checkpoint_dir, side_by_side
from shelfwise.sources.sinks import write_folder
from shelfwise.sources.text_exports import load_text_export


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_text_exports(spark: SparkSession, exports: str, out_dir: str, names: list[str] | None = None) -> DataFrame:
    """Load ``<exports>/<table>`` into typed tables ``<out_dir>/<table>``.

    A row with a value outside its declared type, range or precision is put
    aside whole: its line goes unchanged to ``<out_dir>/rejected/<table>``,
    where it can be mended and loaded again.  Returns one row per such value:
    ``table_name, column_name, row_key, value``.
    """

    def load(name: str) -> DataFrame:
        typed, rejected = load_text_export(spark, spec(name), f"{exports}/{name}")
        write_folder(typed, f"{out_dir}/{name}")
        aside = f"{out_dir}/rejected/{name}"
        rejected.select("line").write.mode("overwrite").text(aside)
        # The values to blame are looked up in the lines put aside, not in the whole export again.
        values = load_text_export(spark, spec(name), aside)[1].select(F.lit(name).alias("table_name"), "row_key", F.explode("bad").alias("b"))
        path = f"{out_dir}/rejected_values/of={name}"
        write_folder(values.select("table_name", "b.column_name", "row_key", "b.value"), path)
        return spark.read.schema("table_name string, column_name string, row_key string, value string").parquet(path)

    return _union(side_by_side(load, names or TABLES))


def keep_valid_rows(tables: Mapping[str, DataFrame], specs: Mapping[str, TableSpec], out_dir: str
                    ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Pick the rows that together satisfy every rule that ``specs`` declare.

    Rows go in three steps, each judging what the one before left: rows that
    break a row rule (``row_rule``), rows that share a key or unique value with
    an earlier kept row (``duplicate``), and rows that refer to a row that is
    not kept (``reference``).  Tables are taken parents first, so the third
    step spreads from members to their loans, fines and payments in one pass.

    Writes kept rows to ``<out_dir>/<table>`` and rejected ones, with their
    step in ``rejected_because``, to ``<out_dir>/rejected/<table>``.  Returns the
    kept tables, and ``table_name, row_key, reason`` for every rejected row.
    """
    spark = next(iter(tables.values())).sparkSession
    checkpoint_dir(spark)

    def judged(name: str) -> tuple[DataFrame, DataFrame]:
        rows = tables[name].withColumn("_row", F.monotonically_increasing_id()).withColumn(
            "_sound", F.size(failed_rules(specs[name])) == 0).checkpoint()
        doubled = later_duplicates(rows.filter("_sound"), specs[name], "_row")
        return rows, rows.filter("NOT _sound").select("_row", F.lit("row_rule").alias("rejected_because")).unionByName(
            doubled.withColumn("rejected_because", F.lit("duplicate"))).checkpoint()

    first = dict(zip(tables, side_by_side(judged, tables)))
    order = load_order(dict(specs))
    kept: dict[str, DataFrame] = {}

    def settle(name: str) -> DataFrame:
        s, columns, (rows, gone) = specs[name], tables[name].columns, first[name]
        orphans = broken_references(rows.join(gone, "_row", "left_anti"), s, kept, "_row")
        gone = gone.unionByName(orphans.withColumn("rejected_because", F.lit("reference"))).checkpoint()
        write_folder(rows.join(gone, "_row", "left_anti").select(*columns), f"{out_dir}/{name}")
        rejected, path = rows.join(gone, "_row").select(*columns, "rejected_because"), f"{out_dir}/rejected/{name}"
        write_folder(rejected, path)
        return spark.read.schema(rejected.schema).parquet(path).select(
            F.lit(name).alias("table_name"), key_text(list(s.key)).alias("row_key"), F.col("rejected_because").alias("reason"))

    found = []
    for level in sorted({order[n] for n in tables}):
        names = [n for n in tables if order[n] == level]
        found += side_by_side(settle, names)
        kept |= {n: spark.read.schema(tables[n].schema).parquet(f"{out_dir}/{n}") for n in names}
    return kept, _union(found)


def prepare_database_load(tables: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Split the raw tables into rows that a database with the declared rules
    accepts as a whole, and rejected rows; see :func:`keep_valid_rows`.  The
    written tables are audited, and the job fails if any rule is still broken."""
    kept, rejected = keep_valid_rows(tables, TABLES, out_dir)
    audit = f"{out_dir}/audit"
    write_folder(violation_counts(kept), audit)
    broken = rejected.sparkSession.read.parquet(audit).limit(5).collect()
    if broken:
        raise RuntimeError(f"kept rows still break rules: {[tuple(r) for r in broken]}")
    return rejected

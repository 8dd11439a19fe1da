"""Bulk writes that keep related tables consistent.

Parquet tables have no UPDATE, DELETE, MERGE or identity columns, so every
write here is a function from the current tables (and a batch or request) to
the new tables plus a report.  Nothing is written until the caller writes
the returned DataFrames; a refused change returns the inputs unchanged.

What each write does to related rows follows the declared references in
:mod:`shelfwise.model`: cascade, set null, or block.  Deletes are judged on
their end state: all rows reached by cascades go together, then any
surviving row that still references a deleted row blocks the whole delete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import collated, label
from shelfwise.functions.sequence import number_rows
from shelfwise.model import CASCADE, CURRENT_TIMESTAMP, SET_NULL, TABLES, TableSpec, references_to
from shelfwise.operators.checks import rule_entries
from shelfwise.session import checkpoint_dir


# --- defaults, keys and identifiers ------------------------------------------------

def apply_defaults(batch: DataFrame, spec: TableSpec, now: dt.datetime) -> DataFrame:
    """Add every declared column the batch omits, with its default (the
    clock default becomes ``now``; no default gives NULL).  Columns present
    in the batch keep their values, explicit NULLs included."""
    present = set(batch.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        elif c.default == CURRENT_TIMESTAMP:
            cols.append(F.lit(now).cast(c.dtype).alias(c.name))
        else:
            cols.append(F.lit(c.default).cast(c.dtype).alias(c.name))
    extra = [F.col(c) for c in batch.columns if c not in {s.name for s in spec.columns}]
    return batch.select(*cols, *extra)


def assign_sequence(batch: DataFrame, existing: DataFrame, key: str, order: list[Column],
                    high_water: int | None = None) -> DataFrame:
    """Fill NULL keys with ``H+1, H+2, ...`` in ``order``, keeping explicit keys.

    ``H`` is the largest key among existing rows and explicit batch keys (or
    ``high_water`` if larger, so keys of deleted rows are not reused).  The
    numbering is range-partitioned, so a batch of any size is numbered
    without passing through one task.
    """
    h_existing = existing.agg(F.max(key)).first()[0]
    h_batch = batch.filter(F.col(key).isNotNull()).agg(F.max(key)).first()[0]
    h = max(x for x in (h_existing, h_batch, high_water, 0) if x is not None)
    asks = number_rows(batch.filter(F.col(key).isNull()), [], order, "_seq")
    asks = asks.withColumn(key, F.lit(h) + F.col("_seq")).drop("_seq")
    return batch.filter(F.col(key).isNotNull()).unionByName(asks)


def assign_uuid(df: DataFrame, column: str) -> DataFrame:
    """Give every row a random version-4 UUID, materialised once in the
    shared checkpoint folder so every later use sees the same values."""
    checkpoint_dir(df.sparkSession)
    return df.withColumn(column, F.expr("uuid()")).checkpoint()


# --- normalising and validating rows ------------------------------------------------

def normalised_label(c: str, labels: tuple[str, ...]) -> Column:
    """The declared spelling of a label that matches one ignoring case,
    accents and trailing spaces; any other value as stored."""
    expr = F.col(c)
    for lab in reversed(labels):
        expr = F.when(collated(c) == F.lit(lab), F.lit(lab)).otherwise(expr)
    return expr


def normalise_labels(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rewrite every enum column of ``df`` with :func:`normalised_label`."""
    cols = {c: normalised_label(c, labels) for c, labels in spec.enums.items() if c in df.columns}
    return df.withColumns(cols) if cols else df


def failed_rules(spec: TableSpec, kinds=("not_null", "enum", "length", "check", "json"),
                 accents_matter: bool = False) -> Column:
    """Array of the names of the row rules a row breaks, in rule order.
    Labels are compared ignoring case, trailing spaces and, unless
    ``accents_matter``, accents."""
    entries = rule_entries(spec, kinds)
    if accents_matter:
        unlisted = {f"enum:{c}": F.coalesce(~label(c).isin(list(labels)), F.lit(False)) for c, labels in spec.enums.items()}
        entries = [(name, unlisted.get(name, bad), value) for name, bad, value in entries]
    if not entries:
        return F.array().cast("array<string>")
    return F.filter(F.array(*[F.when(bad, F.lit(name)) for name, bad, _ in entries]),
                    lambda x: x.isNotNull())


@dataclass
class InsertResult:
    """``outcomes``: one row per batch row with ``outcome`` and ``reason``;
    ``accepted``: rows to append; ``quarantined``: rejected rows with reason."""

    outcomes: DataFrame
    accepted: DataFrame
    quarantined: DataFrame


def insert_quarantine(existing: DataFrame, batch: DataFrame, spec: TableSpec, order: list[str],
                      unique_ci: list[str] | None = None) -> InsertResult:
    """Validate a batch against the table, quarantining bad rows.

    Rows are judged in ``order``.  A row's reason is the first of:
    ``not_null``, ``enum``, ``length`` (row rules), ``primary_key`` (key
    already existing or held by an earlier accepted row) and ``unique``
    (a case/accent-insensitive unique value already existing or held by an
    earlier accepted row).

    Conflicts inside the batch are settled as if rows were inserted one by
    one, but in parallel rounds: a row none of whose still-undecided
    conflicting rows comes earlier is accepted, rows conflicting with an
    accepted row are rejected, and the rounds repeat until every row is
    decided -- usually one or two rounds.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    key = list(spec.key)
    uniq = list(unique_ci if unique_ci is not None else spec.unique_ci)
    ordered = batch.withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    def first_rule(kinds):
        return F.try_element_at(failed_rules(spec, kinds, accents_matter=True), F.lit(1))

    def kind_of(name):
        return F.when(name.isNull(), F.lit(None)).otherwise(F.split(name, ":")[0])

    reason = kind_of(first_rule(("not_null",)))
    reason = F.coalesce(reason, kind_of(first_rule(("enum",))), kind_of(first_rule(("length",))))
    judged = ordered.withColumn("reason", reason)

    existing_keys = existing.select(*[F.col(k).alias(f"_ek_{k}") for k in key]).distinct()
    cond = [F.col(k) == F.col(f"_ek_{k}") for k in key]
    judged = judged.join(existing_keys, cond, "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col(f"_ek_{key[0]}").isNotNull(), F.lit("primary_key"))))
    judged = judged.drop(*[f"_ek_{k}" for k in key])
    for u in uniq:
        ev = existing.select(collated(u).alias("_ev")).filter(F.col("_ev").isNotNull()).distinct()
        judged = judged.join(ev, collated(u) == F.col("_ev"), "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("_ev").isNotNull(), F.lit("unique")))).drop("_ev")

    sort_cols = [F.col(c) for c in order] + [F.col("_row")]
    pos = F.struct(*sort_cols)
    judged = judged.withColumn("_pos", pos).withColumn(
        "_state", F.when(F.col("reason").isNull(), F.lit("open")).otherwise(F.lit("rejected")))
    judged = judged.checkpoint()

    groups = [("primary_key", [F.col(k) for k in key])] + [("unique", [collated(u)]) for u in uniq]
    # Each round settles at least the first open row.
    while not judged.filter(F.col("_state") == "open").isEmpty():
        state = judged
        # Reject open rows that collide with an accepted row (key first).
        for kind, gk in groups:
            acc = state.filter(F.col("_state") == "accepted").select(
                *[g.alias(f"_g{i}") for i, g in enumerate(gk)]).distinct()
            hit = F.lit(True)
            for i, g in enumerate(gk):
                hit = hit & (g == F.col(f"_g{i}"))
            state = state.join(acc, hit, "left").withColumn(
                "_hit", F.col("_g0").isNotNull()).drop(*[f"_g{i}" for i in range(len(gk))])
            state = state.withColumn("reason", F.when((F.col("_state") == "open") & F.col("_hit"), F.lit(kind))
                                     .otherwise(F.col("reason"))).withColumn(
                "_state", F.when((F.col("_state") == "open") & F.col("_hit"), F.lit("rejected"))
                .otherwise(F.col("_state"))).drop("_hit")
        # Accept open rows that come first among open rows of every group.
        is_first = F.lit(True)
        for i, (kind, gk) in enumerate(groups):
            firsts = state.filter(F.col("_state") == "open").groupBy(
                *[g.alias(f"_f{j}") for j, g in enumerate(gk)]).agg(F.min("_pos").alias(f"_min{i}"))
            hit = F.lit(True)
            for j, g in enumerate(gk):
                hit = hit & (g == F.col(f"_f{j}"))
            state = state.join(firsts, hit, "left").drop(*[f"_f{j}" for j in range(len(gk))])
            is_first = is_first & (F.col(f"_min{i}").isNull() | (F.col(f"_min{i}") == F.col("_pos")))
        state = state.withColumn(
            "_state", F.when((F.col("_state") == "open") & is_first, F.lit("accepted")).otherwise(F.col("_state")))
        judged = state.drop(*[f"_min{i}" for i in range(len(groups))]).checkpoint()

    outcome = F.when(F.col("_state") == "accepted", F.lit("accepted")).otherwise(F.lit("quarantined"))
    final = judged.withColumn("outcome", outcome).withColumn(
        "reason", F.when(F.col("outcome") == "accepted", F.lit(None)).otherwise(F.col("reason")))
    accepted = normalise_labels(final.filter(F.col("outcome") == "accepted").select(*batch.columns), spec)
    quarantined = final.filter(F.col("outcome") == "quarantined").select(*batch.columns, "reason")
    outcomes = final.select(*key, "outcome", "reason")
    return InsertResult(outcomes, accepted, quarantined)


def bad_rows_for_insert(tables: Mapping[str, DataFrame], existing: DataFrame, batch: DataFrame,
                        spec: TableSpec) -> DataFrame:
    """Batch rows that would make an all-or-nothing insert fail: a broken row
    rule (NOT NULL, label, row check), a reference with no parent, or a key
    that exists already or appears twice in the batch.  Adds ``reasons``."""
    key = list(spec.key)
    checked = batch.withColumn("_rules", failed_rules(spec, ("not_null", "enum", "check"), accents_matter=True))
    for fk in spec.foreign_keys:
        if fk.parent not in tables:
            continue
        parent = tables[fk.parent].select(F.col(fk.parent_column).alias("_p")).distinct()
        checked = checked.join(parent, F.col(fk.column) == F.col("_p"), "left").withColumn(
            "_rules", F.when(F.col(fk.column).isNotNull() & F.col("_p").isNull(),
                             F.array_append("_rules", F.lit(f"foreign_key:{fk.column}")))
            .otherwise(F.col("_rules"))).drop("_p")
    taken = existing.select(*key).unionAll(batch.select(*key)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("_uses")).filter(F.col("_uses") > 1).select(*key)
    checked = checked.join(taken.withColumn("_dup", F.lit(True)), key, "left").withColumn(
        "_rules", F.when(F.col("_dup"), F.array_append("_rules", F.lit("primary_key"))).otherwise(F.col("_rules")))
    return checked.filter(F.size("_rules") > 0).withColumnRenamed("_rules", "reasons").drop("_dup")


# --- updates ---------------------------------------------------------------------------

def update_rows(table: DataFrame, changes: DataFrame, spec: TableSpec, now: dt.datetime,
                stamp: str | None = "updated_at") -> tuple[DataFrame, DataFrame]:
    """Apply keyed changes; return ``(new_table, changed_report)``.

    ``changes`` has the key and the columns to set.  A row counts as changed
    when any set column differs from its old value (NULLs equal, exact
    comparison); its ``stamp`` column then becomes ``now``.  Rows outside the
    change set are untouched, and a stamp that the changes set themselves is
    kept.  The report has one row per changed key with the new values, the
    stamp and ``changed``.  Raises ``ValueError`` if a key has two changes.
    """
    key = list(spec.key)
    if not changes.groupBy(*key).count().filter("count > 1").isEmpty():
        raise ValueError(f"changes of {spec.name} name a key more than once")
    if stamp in changes.columns:
        stamp = None
    cols = [c for c in changes.columns if c not in key]
    ch = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in cols]).withColumn("_in", F.lit(True))
    joined = table.join(ch, key, "left")
    differs = F.lit(False)
    for c in cols:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
    joined = joined.withColumn("changed", F.coalesce(F.col("_in"), F.lit(False)) & differs)
    for c in cols:
        joined = joined.withColumn(c, F.when(F.col("_in"), F.col(f"_new_{c}")).otherwise(F.col(c)))
    if stamp:
        joined = joined.withColumn(stamp, F.when(F.col("changed"), F.lit(now).cast("timestamp"))
                                   .otherwise(F.col(stamp)))
    report = joined.filter(F.col("_in")).select(*key, *cols, *( [stamp] if stamp else []), "changed")
    new_table = joined.select(*table.columns)
    return new_table, report


# --- deletes -------------------------------------------------------------------------------

@dataclass
class DeleteResult:
    """Outcome of a delete judged on its end state.

    ``blockers``: (table_name, key, child_table, child_rows) for deleted rows
    still referenced by surviving rows through a blocking reference.
    ``tables``: the tables after the delete (the inputs when refused).
    ``deleted`` / ``nulled``: per-table counts of removed rows and of rows
    whose reference was cleared.
    """

    blockers: DataFrame
    tables: dict[str, DataFrame]
    deleted: dict[str, DataFrame] = field(default_factory=dict)
    nulled: dict[str, DataFrame] = field(default_factory=dict)


def _keys_of(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()


def delete_rows(tables: Mapping[str, DataFrame], table: str, where: Column) -> DeleteResult:
    """Delete the rows of ``table`` matching ``where`` and act on references.

    Cascading references remove dependent rows (repeatedly, along chains);
    set-null references clear the referencing column of surviving rows; any
    other reference from a surviving row blocks the delete, which is then
    refused as a whole.
    """
    doomed: dict[str, DataFrame] = {table: tables[table].filter(where)}
    frontier = [table]
    while frontier:
        parent = frontier.pop()
        pkey = TABLES[parent].key[0]
        for child, fk in references_to(parent):
            if fk.on_delete != CASCADE or child not in tables:
                continue
            gone = tables[child].join(_keys_of(doomed[parent], pkey),
                                      F.col(fk.column) == F.col("_k"), "left_semi")
            doomed[child] = doomed[child].unionByName(gone).distinct() if child in doomed else gone
            frontier.append(child)
    survivors: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if name in doomed:
            spec = TABLES[name]
            gone = doomed[name].select(*spec.key).distinct()
            survivors[name] = df.join(gone, list(spec.key), "left_anti")
        else:
            survivors[name] = df
    blocks = []
    nulled: dict[str, DataFrame] = {}
    for parent, gone_rows in doomed.items():
        pkey = TABLES[parent].key[0]
        gone_keys = _keys_of(gone_rows, pkey)
        for child, fk in references_to(parent):
            if child not in tables or fk.on_delete == CASCADE:
                continue
            refs = survivors[child].join(gone_keys, F.col(fk.column) == F.col("_k"), "left_semi")
            if fk.on_delete == SET_NULL:
                hit = gone_keys.withColumnRenamed("_k", "_gone")
                survivors[child] = survivors[child].join(hit, F.col(fk.column) == F.col("_gone"), "left") \
                    .withColumn(fk.column, F.when(F.col("_gone").isNotNull(), F.lit(None).cast("long"))
                                .otherwise(F.col(fk.column))).drop("_gone")
                nulled[child] = refs
            else:
                blocks.append(refs.groupBy(F.col(fk.column).alias("key")).agg(
                    F.count(F.lit(1)).alias("child_rows")).select(
                    F.lit(parent).alias("table_name"), "key", F.lit(child).alias("child_table"), "child_rows"))
    spark = tables[table].sparkSession
    if blocks:
        blockers = blocks[0]
        for b in blocks[1:]:
            blockers = blockers.unionByName(b)
    else:
        blockers = spark.createDataFrame([], "table_name string, key long, child_table string, child_rows long")
    checkpoint_dir(spark)
    blockers = blockers.checkpoint()
    if not blockers.isEmpty():
        return DeleteResult(blockers, dict(tables))
    return DeleteResult(blockers, survivors, doomed, nulled)


# --- re-keying --------------------------------------------------------------------------------

@dataclass
class RekeyResult:
    collisions: DataFrame
    tables: dict[str, DataFrame]
    changed: dict[str, DataFrame]


def update_keys(tables: Mapping[str, DataFrame], table: str, mapping: DataFrame) -> RekeyResult:
    """Re-key rows of ``table`` by ``mapping(old_key, new_key)``.

    References declared ``on update cascade`` follow the new keys; any other
    reference to a re-keyed row blocks the change (reported in
    ``collisions``), as does a new key equal to an unmapped existing key or
    to another new key.
    """
    spec = TABLES[table]
    key = spec.key[0]
    df = tables[table]
    m = mapping.select(F.col("old_key"), F.col("new_key"))
    unmapped = df.join(m, F.col(key) == F.col("old_key"), "left_anti").select(F.col(key).alias("new_key"))
    clash_existing = m.join(unmapped, "new_key", "left_semi").select(
        F.lit("existing_key").alias("reason"), "old_key", "new_key")
    clash_twice = m.groupBy("new_key").agg(F.count(F.lit(1)).alias("n"), F.min("old_key").alias("old_key")) \
        .filter(F.col("n") > 1).select(F.lit("new_key_twice").alias("reason"), "old_key", "new_key")
    collisions = clash_existing.unionByName(clash_twice)
    new_tables = dict(tables)
    changed: dict[str, DataFrame] = {}
    rk = df.join(m, F.col(key) == F.col("old_key"), "left")
    changed[table] = rk.filter(F.col("old_key").isNotNull())
    new_tables[table] = rk.withColumn(key, F.coalesce("new_key", F.col(key))).select(*df.columns)
    for child, fk in references_to(table):
        if child not in tables:
            continue
        cdf = new_tables[child] if child != table else new_tables[table]
        base = tables[child]
        if fk.on_update == CASCADE:
            j = cdf.join(m, F.col(fk.column) == F.col("old_key"), "left")
            changed[child] = j.filter(F.col("old_key").isNotNull())
            new_tables[child] = j.withColumn(fk.column, F.coalesce("new_key", F.col(fk.column))).select(*base.columns)
        else:
            refs = base.join(m, F.col(fk.column) == F.col("old_key"), "left_semi")
            collisions = collisions.unionByName(refs.select(
                F.lit(f"referenced_by:{child}.{fk.column}").alias("reason"),
                F.col(fk.column).alias("old_key"), F.lit(None).cast("long").alias("new_key")))
    return RekeyResult(collisions, new_tables, changed)


# --- merge by a business key ------------------------------------------------------------------

def upsert_by_key(table: DataFrame, feed: DataFrame, spec: TableSpec, match_col: str,
                  source_col: str, set_cols: list[str], now: dt.datetime,
                  insert_order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge ``feed`` into ``table`` on the exact value of ``match_col``.

    Each feed row is ``rejected`` (NULL match value, one that several feed rows
    have, or two or more matching rows), ``unchanged`` (one match, ``set_cols`` equal), ``update`` (one
    match, a value differs) or ``insert`` (no match; new keys above the
    highest existing key, numbered in ``insert_order``).  Returns
    ``(actions, new_table)``; updated rows get ``updated_at = now``.
    """
    key = spec.key[0]
    matches = table.filter(F.col(match_col).isNotNull()).groupBy(match_col).agg(
        F.count(F.lit(1)).alias("_m"), F.min(key).alias("_target"))
    cur = table.select(F.col(key).alias("_target"), *[F.col(c).alias(f"_old_{c}") for c in set_cols])
    asked = feed.groupBy(match_col).agg(F.count(F.lit(1)).alias("_asked"))
    f = feed.join(matches, match_col, "left").join(asked, match_col, "left").join(cur, "_target", "left")
    same = F.lit(True)
    for c in set_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    action = (F.when(F.col(match_col).isNull() | (F.col("_m") >= 2) | (F.col("_asked") >= 2), F.lit("rejected"))
              .when(F.col("_m") == 1, F.when(same, F.lit("unchanged")).otherwise(F.lit("update")))
              .otherwise(F.lit("insert")))
    f = f.withColumn("action", action).withColumn(
        key, F.when(F.col("action").isin("update", "unchanged"), F.col("_target")))
    h = table.agg(F.max(key)).first()[0] or 0
    ins = f.filter(F.col("action") == "insert")
    ins = number_rows(ins, [], [F.col(c).asc_nulls_last() for c in insert_order], "_seq").withColumn(
        key, F.lit(h) + F.col("_seq")).drop("_seq")
    actions = f.filter(F.col("action") != "insert").unionByName(ins)
    upd = actions.filter(F.col("action") == "update").select(
        key, F.lit(True).alias("_upd"), *[F.col(c).alias(f"_set_{c}") for c in set_cols])
    merged = table.join(upd, key, "left")
    hit = F.coalesce(F.col("_upd"), F.lit(False))
    for c in set_cols:
        merged = merged.withColumn(c, F.when(hit, F.col(f"_set_{c}")).otherwise(F.col(c)))
    if "updated_at" in table.columns:
        merged = merged.withColumn("updated_at", F.when(hit, F.lit(now).cast("timestamp")).otherwise(F.col("updated_at")))
    merged = merged.select(*table.columns)
    inserted = actions.filter(F.col("action") == "insert")
    new_rows = apply_defaults(inserted.select(key, match_col, *set_cols), spec, now).select(*table.columns)
    return actions, merged.unionByName(new_rows)

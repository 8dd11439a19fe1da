"""Integrity checks: scan whole tables and return the rows that break a rule.

A database rejects one bad write at a time; these checks judge raw tables in
bulk.  Every check returns the same four string columns so results can be
unioned into one data-quality table:

``table_name, constraint_name, row_key, value``

``row_key`` is the primary key as decimal text (composite keys joined by
``'|'``), NULL when the key is NULL.  One row per violating row and
constraint; repeated input rows give repeated output rows.

Row-level rules (NOT NULL, labels, lengths, row predicates, JSON) are
evaluated together in a single projection per table, then exploded, so each
table is scanned once for all of them.  Key-based rules aggregate the key
first (map-side partial counts), keep only the colliding values and
semi-join them back.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import collated, json_is_valid, key_text
from shelfwise.model import TABLES, TableSpec

VIOLATION_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("constraint_name", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

ROW_RULES = ("not_null", "enum", "length", "check", "json")


def _text(c: Column) -> Column:
    return c.cast("string")


def rule_entries(spec: TableSpec, kinds: Iterable[str] = ROW_RULES) -> list[tuple[str, Column, Column]]:
    """(constraint_name, violated, value) for every row-level rule of a table.

    ``violated`` is a boolean that is true only for a definite violation.
    """
    kinds = set(kinds)
    out: list[tuple[str, Column, Column]] = []
    if "not_null" in kinds:
        for c in spec.required:
            out.append((f"not_null:{c}", F.col(c).isNull(), F.lit(None).cast("string")))
    if "enum" in kinds:
        for c, labels in spec.enums.items():
            bad = F.col(c).isNotNull() & ~collated(c).isin(list(labels))
            out.append((f"enum:{c}", bad, F.col(c)))
    if "length" in kinds:
        for c, n in spec.lengths.items():
            out.append((f"length:{c}", F.coalesce(F.char_length(c) > n, F.lit(False)), F.col(c)))
    if "check" in kinds:
        for chk in spec.checks:
            out.append((chk.name, ~F.coalesce(F.expr(chk.expr), F.lit(True)), _text(F.col(chk.column))))
    if "json" in kinds:
        for c in spec.json_columns:
            out.append((f"json:{c}", F.coalesce(~json_is_valid(c), F.lit(False)), F.col(c)))
    return out


def row_violations(df: DataFrame, spec: TableSpec, kinds: Iterable[str] = ROW_RULES) -> DataFrame:
    """Violations of row-level rules, all evaluated in one pass over ``df``."""
    entries = rule_entries(spec, kinds)
    if not entries:
        return df.sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    found = F.filter(
        F.array(*[
            F.when(bad, F.struct(F.lit(name).alias("constraint_name"), _text(value).alias("value")))
            for name, bad, value in entries
        ]),
        lambda x: x.isNotNull(),
    )
    return (
        df.select(key_text(list(spec.key)).alias("row_key"), found.alias("v"))
        .filter(F.size("v") > 0)
        .select(F.lit(spec.name).alias("table_name"), F.explode("v").alias("v"), "row_key")
        .select("table_name", "v.constraint_name", "row_key", "v.value")
    )


def _colliding(df: DataFrame, spec: TableSpec, constraint: str, group_key: Column,
               value: Column) -> DataFrame:
    """Rows whose non-NULL ``group_key`` occurs in two or more rows."""
    keyed = df.select(key_text(list(spec.key)).alias("row_key"), group_key.alias("_g"),
                      _text(value).alias("value")).filter(F.col("_g").isNotNull())
    dup = keyed.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_g")
    return keyed.join(dup, "_g", "left_semi").select(
        F.lit(spec.name).alias("table_name"), F.lit(constraint).alias("constraint_name"),
        "row_key", "value")


def check_not_null(df: DataFrame, spec: TableSpec) -> DataFrame:
    return row_violations(df, spec, ["not_null"])


def check_enums(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Labels outside the declared list, ignoring case, accents and trailing
    spaces (so ``'Active'`` passes and ``' active'`` does not); NULL passes."""
    return row_violations(df, spec, ["enum"])


def check_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Text longer than its declared limit, counted in characters."""
    return row_violations(df, spec, ["length"])


def check_predicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows for which a declared row rule is FALSE; unknown (NULL) passes."""
    return row_violations(df, spec, ["check"])


def check_json(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Non-NULL payloads that are not one JSON text; repeated keys are valid."""
    return row_violations(df, spec, ["json"])


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row whose non-NULL key occurs more than once, exact repeats too.

    The key is all there is to report, so repeated keys are written out as often
    as they occur instead of joining the table again."""
    repeated = _repeated_keys(df, spec).select(key_text(list(spec.key)).alias("k"), F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    return repeated.select(F.lit(spec.name).alias("table_name"), F.lit("primary_key").alias("constraint_name"),
                           F.col("k").alias("row_key"), F.col("k").alias("value"))


def _repeated_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    keys = df.select(*spec.key).dropna()
    return keys.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)


def check_unique(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows sharing a value of an exactly-compared unique column."""
    parts = [_colliding(df, spec, f"unique:{c}", F.col(c), F.col(c)) for c in spec.unique]
    return _union(parts, df)


def check_unique_collated(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose unique text collides ignoring case, accents and trailing
    spaces; the stored value is reported unchanged."""
    parts = [_colliding(df, spec, f"unique_ci:{c}", collated(c), F.col(c)) for c in spec.unique_ci]
    return _union(parts, df)


def hold_target(member: str = "member_id", copy: str = "copy_id", book: str = "book_id") -> Column:
    """``member|copy:<id>`` for a hold naming a copy, else ``member|book:<id>``;
    NULL when the member or the target is NULL."""
    target = F.when(F.col(copy).isNotNull(), F.concat(F.lit("copy:"), F.col(copy).cast("string"))) \
        .otherwise(F.concat(F.lit("book:"), F.col(book).cast("string")))
    return F.concat(F.col(member).cast("string"), F.lit("|"), target)


def check_unique_expression(reservations: DataFrame, spec: TableSpec | None = None) -> DataFrame:
    """Members holding the same target (named copy, else book) more than once,
    whatever the holds' statuses."""
    spec = spec or TABLES["reservations"]
    v = hold_target()
    return _colliding(reservations, spec, "unique:member_target", v, v)


def orphan_references(tables: Mapping[str, DataFrame], specs: Iterable[TableSpec] | None = None) -> DataFrame:
    """(table_name, constraint_name, row_key, ref) for references with no
    parent row.

    Each reference is its own anti-join, so adaptive execution can broadcast
    the parent keys when the measured parent is small (staff, categories)
    and fall back to a shuffle join, with skewed partitions split, when it
    is large (members, books, loans).
    """
    parts = []
    for spec in specs or TABLES.values():
        if spec.name not in tables:
            continue
        child = tables[spec.name]
        for fk in spec.foreign_keys:
            if fk.parent not in tables:
                continue
            parent_keys = tables[fk.parent].select(F.col(fk.parent_column).alias("ref"))
            parts.append(
                child.filter(F.col(fk.column).isNotNull())
                .select(key_text(list(spec.key)).alias("row_key"), F.col(fk.column).alias("ref"))
                .join(parent_keys, "ref", "left_anti")
                .select(F.lit(spec.name).alias("table_name"),
                        F.lit(f"foreign_key:{fk.column}").alias("constraint_name"), "row_key", "ref"))
    return _union_all(parts)


def check_foreign_keys(tables: Mapping[str, DataFrame],
                       specs: Iterable[TableSpec] | None = None) -> DataFrame:
    """Non-NULL references with no parent row, the self-reference included."""
    return orphan_references(tables, specs).select(
        "table_name", "constraint_name", "row_key", F.col("ref").cast("string").alias("value"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _union(parts: list[DataFrame], like: DataFrame | None, tables: Mapping | None = None) -> DataFrame:
    if parts:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    spark = like.sparkSession if like is not None else next(iter(tables.values())).sparkSession
    return spark.createDataFrame([], VIOLATION_SCHEMA)


def _for_tables(tables: Mapping[str, DataFrame], fn, names: Iterable[str] | None = None) -> DataFrame:
    parts = [fn(tables[n], TABLES[n]) for n in (names or TABLES) if n in tables]
    return _union(parts, None, tables)


def all_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_not_null)


def all_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_primary_key)


def all_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_unique, [n for n, s in TABLES.items() if s.unique])


def all_unique_collated(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_unique_collated, [n for n, s in TABLES.items() if s.unique_ci])


def all_predicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_predicates, [n for n, s in TABLES.items() if s.checks])


def all_enums(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_enums, [n for n, s in TABLES.items() if s.enums])


def all_lengths(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_types, [n for n, s in TABLES.items() if s.lengths])


def all_json(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _for_tables(tables, check_json, [n for n, s in TABLES.items() if s.json_columns])


def exact_key_rules(spec: TableSpec) -> list[tuple[str, Column, Column]]:
    """(constraint_name, group key, reported value) of the exactly-compared key
    rules of a table besides its primary key: unique columns, and the member
    and target of a hold."""
    rules = [(f"unique:{c}", F.col(c).cast("string"), F.col(c).cast("string")) for c in spec.unique]
    if spec.name == "reservations":
        rules.append(("unique:member_target", hold_target(), hold_target()))
    return rules


def _keyed(df: DataFrame, spec: TableSpec) -> DataFrame:
    entries = F.filter(F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), g.alias("g"), v.alias("value"))
        for name, g, v in exact_key_rules(spec)]), lambda e: e["g"].isNotNull())
    return df.select(key_text(list(spec.key)).alias("row_key"), F.explode(entries).alias("e")).select(
        "e.constraint_name", "e.g", "row_key", "e.value")


def key_collisions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Violations of all exactly-compared key rules of a table: one aggregation
    over its keys and, if it has other such rules, one over (rule, value) with
    a semi-join back."""
    primary = check_primary_key(df, spec)
    if not exact_key_rules(spec):
        return primary
    keyed = _keyed(df, spec)
    dup = keyed.groupBy("constraint_name", "g").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") > 1).select("constraint_name", "g")
    return primary.unionByName(keyed.join(dup, ["constraint_name", "g"], "left_semi").select(
        F.lit(spec.name).alias("table_name"), "constraint_name", "row_key", "value"))


def integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every row-level violation of every declared rule, repeats kept.

    Per table, row rules take one pass and exact key rules one aggregation;
    each case-insensitive unique column adds one aggregation, and all
    reference adds one anti-join.
    """
    parts = [row_violations(tables[n], TABLES[n]) for n in TABLES if n in tables]
    parts += [key_collisions(tables[n], TABLES[n]) for n in TABLES if n in tables]
    parts += [check_unique_collated(tables[n], s) for n, s in TABLES.items() if s.unique_ci and n in tables]
    parts.append(check_foreign_keys(tables))
    return _union(parts, None, tables)


def violation_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, constraint_name, violations) for constraints with at
    least one violation, without materialising the violating rows: row rules
    are summed in one aggregation per table, key rules sum the sizes of
    colliding groups, references count the anti-join."""
    parts = []
    for n in TABLES:
        if n not in tables:
            continue
        spec, df = TABLES[n], tables[n]
        entries = rule_entries(spec)
        if entries:
            sums = df.agg(*[F.sum(F.when(bad, 1).otherwise(0)).alias(f"_c{i}") for i, (_, bad, _) in enumerate(entries)])
            parts.append(sums.select(F.explode(F.array(*[
                F.struct(F.lit(name).alias("constraint_name"), F.col(f"_c{i}").cast("long").alias("violations"))
                for i, (name, _, _) in enumerate(entries)])).alias("e")).select(
                F.lit(n).alias("table_name"), "e.constraint_name", "e.violations"))
        parts.append(_repeated_keys(df, spec).agg(F.sum("_n").alias("violations")).select(
            F.lit(n).alias("table_name"), F.lit("primary_key").alias("constraint_name"), "violations"))
        if exact_key_rules(spec):
            groups = _keyed(df, spec).groupBy("constraint_name", "g").agg(F.count(F.lit(1)).alias("_n"))
            parts.append(groups.filter(F.col("_n") > 1).groupBy("constraint_name").agg(
                F.sum("_n").alias("violations")).select(F.lit(n).alias("table_name"), "constraint_name", "violations"))
        for c in spec.unique_ci:
            g = df.select(collated(c).alias("_g")).filter(F.col("_g").isNotNull()).groupBy("_g").agg(
                F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
            parts.append(g.agg(F.sum("_n").alias("violations")).select(
                F.lit(n).alias("table_name"), F.lit(f"unique_ci:{c}").alias("constraint_name"), "violations"))
    parts.append(orphan_references(tables).groupBy("table_name", "constraint_name").agg(
        F.count(F.lit(1)).alias("violations")))
    return _union_all([p.select("table_name", "constraint_name", F.col("violations").cast("long"))
                       for p in parts]).filter(F.col("violations") > 0)


def declared_constraints(specs: Iterable[TableSpec] | None = None) -> list[tuple[str, str]]:
    """Every (table_name, constraint_name) the checks can report."""
    out = []
    for s in specs or TABLES.values():
        out += [(s.name, f"not_null:{c}") for c in s.required]
        out.append((s.name, "primary_key"))
        out += [(s.name, f"unique:{c}") for c in s.unique]
        out += [(s.name, f"unique_ci:{c}") for c in s.unique_ci]
        if s.name == "reservations":
            out.append((s.name, "unique:member_target"))
        out += [(s.name, f"foreign_key:{fk.column}") for fk in s.foreign_keys]
        out += [(s.name, f"enum:{c}") for c in s.enums]
        out += [(s.name, f"length:{c}") for c in s.lengths]
        out += [(s.name, c.name) for c in s.checks]
        out += [(s.name, f"json:{c}") for c in s.json_columns]
    return out


def audit_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation count for every declared constraint, zeros included."""
    spark = next(iter(tables.values())).sparkSession
    names = [s for s in TABLES.values() if s.name in tables]
    declared = spark.createDataFrame(declared_constraints(names), "table_name string, constraint_name string")
    counts = violation_counts(tables)
    return declared.join(counts, ["table_name", "constraint_name"], "left").select(
        "table_name", "constraint_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


# Reference SQL (DuckDB dialect) for the checks over the twelve tables; tests
# compare the operators with it.

_KEY = {
    "categories": "category_id", "staff": "staff_id", "members": "member_id",
    "authors": "author_id", "books": "book_id", "copies": "copy_id", "loans": "loan_id",
    "reservations": "reservation_id", "fines": "fine_id", "payments": "payment_id",
    "transaction_log": "log_id",
}

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, 'primary_key' AS constraint_name, CAST({k} AS VARCHAR) AS row_key,
         CAST({k} AS VARCHAR) AS value FROM {t}
         WHERE {k} IN (SELECT {k} FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)"""
     for t, k in _KEY.items()]
    + ["""SELECT 'book_authors', 'primary_key', CAST(book_id AS VARCHAR) || '|' || CAST(author_id AS VARCHAR),
          CAST(book_id AS VARCHAR) || '|' || CAST(author_id AS VARCHAR) FROM book_authors
          WHERE (book_id, author_id) IN (SELECT (book_id, author_id) FROM book_authors
                 WHERE book_id IS NOT NULL AND author_id IS NOT NULL
                 GROUP BY book_id, author_id HAVING count(*) > 1)"""]
)

CHECK_UNIQUE_SQL = """
SELECT 'books' AS table_name, 'unique:isbn' AS constraint_name, CAST(book_id AS VARCHAR) AS row_key, isbn AS value
FROM books WHERE isbn IN (SELECT isbn FROM books WHERE isbn IS NOT NULL GROUP BY isbn HAVING count(*) > 1)
UNION ALL
SELECT 'staff', 'unique:employee_id', CAST(staff_id AS VARCHAR), employee_id
FROM staff WHERE employee_id IN (SELECT employee_id FROM staff WHERE employee_id IS NOT NULL
                                 GROUP BY employee_id HAVING count(*) > 1)
"""

CHECK_UNIQUE_COLLATED_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, 'unique_ci:{c}' AS constraint_name, CAST({k} AS VARCHAR) AS row_key, {c} AS value
        FROM {t} WHERE lower(strip_accents(rtrim({c}))) IN (
          SELECT lower(strip_accents(rtrim({c}))) FROM {t} WHERE {c} IS NOT NULL
          GROUP BY 1 HAVING count(*) > 1)"""
    for t, k, c in [("members", "member_id", "email"), ("staff", "staff_id", "email"),
                    ("categories", "category_id", "category_name")]
)

CHECK_UNIQUE_EXPRESSION_SQL = """
WITH r AS (
  SELECT reservation_id,
         CAST(member_id AS VARCHAR) || '|' || CASE WHEN copy_id IS NOT NULL THEN 'copy:' || CAST(copy_id AS VARCHAR)
                                                   ELSE 'book:' || CAST(book_id AS VARCHAR) END AS v
  FROM reservations)
SELECT 'reservations' AS table_name, 'unique:member_target' AS constraint_name,
       CAST(reservation_id AS VARCHAR) AS row_key, v AS value
FROM r WHERE v IN (SELECT v FROM r WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1)
"""

_FKS = [
    ("categories", "category_id", "parent_category_id", "categories", "category_id"),
    ("books", "book_id", "category_id", "categories", "category_id"),
    ("copies", "copy_id", "book_id", "books", "book_id"),
    ("loans", "loan_id", "member_id", "members", "member_id"),
    ("loans", "loan_id", "book_id", "books", "book_id"),
    ("loans", "loan_id", "copy_id", "copies", "copy_id"),
    ("reservations", "reservation_id", "member_id", "members", "member_id"),
    ("reservations", "reservation_id", "book_id", "books", "book_id"),
    ("reservations", "reservation_id", "copy_id", "copies", "copy_id"),
    ("fines", "fine_id", "member_id", "members", "member_id"),
    ("fines", "fine_id", "loan_id", "loans", "loan_id"),
    ("payments", "payment_id", "member_id", "members", "member_id"),
    ("payments", "payment_id", "fine_id", "fines", "fine_id"),
    ("payments", "payment_id", "received_by", "staff", "staff_id"),
    ("transaction_log", "log_id", "member_id", "members", "member_id"),
    ("transaction_log", "log_id", "book_id", "books", "book_id"),
    ("transaction_log", "log_id", "staff_id", "staff", "staff_id"),
]

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, 'foreign_key:{c}' AS constraint_name, CAST({k} AS VARCHAR) AS row_key,
                CAST({c} AS VARCHAR) AS value
         FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"""
     for t, k, c, p, pk in _FKS]
    + [f"""SELECT 'book_authors', 'foreign_key:{c}', CAST(book_id AS VARCHAR) || '|' || CAST(author_id AS VARCHAR),
                CAST({c} AS VARCHAR)
         FROM book_authors WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {p} WHERE {c} IS NOT NULL)"""
       for c, p in [("book_id", "books"), ("author_id", "authors")]]
)

CHECK_PREDICATES_SQL = """
SELECT 'books' AS table_name, 'check:available_copies' AS constraint_name, CAST(book_id AS VARCHAR) AS row_key,
       CAST(available_copies AS VARCHAR) AS value FROM books WHERE NOT (available_copies >= 0)
UNION ALL
SELECT 'loans', 'check:open_loan_renewals', CAST(loan_id AS VARCHAR), CAST(renewal_count AS VARCHAR)
FROM loans WHERE NOT (return_date IS NOT NULL OR renewal_count >= 0)
UNION ALL
SELECT 'fines', 'check:fine_amount', CAST(fine_id AS VARCHAR), CAST(amount AS VARCHAR) FROM fines WHERE NOT (amount > 0)
UNION ALL
SELECT 'payments', 'check:payment_amount', CAST(payment_id AS VARCHAR), CAST(amount_cents AS VARCHAR)
FROM payments WHERE NOT (amount_cents > 0)
UNION ALL
SELECT 'payments', 'check:payment_method', CAST(payment_id AS VARCHAR), method
FROM payments WHERE NOT (method IN ('cash', 'card', 'online'))
"""

_ENUMS = [
    ("staff", "staff_id", "role", "'librarian','assistant','manager','admin'"),
    ("staff", "staff_id", "status", "'active','inactive'"),
    ("members", "member_id", "membership_type", "'regular','student','senior','premium'"),
    ("members", "member_id", "status", "'active','suspended','expired'"),
    ("book_authors", None, "author_role", "'primary','co-author','editor','translator'"),
    ("loans", "loan_id", "status", "'active','returned','overdue','lost'"),
    ("reservations", "reservation_id", "status", "'active','fulfilled','cancelled','expired'"),
    ("fines", "fine_id", "status", "'unpaid','paid','waived'"),
    ("transaction_log", "log_id", "transaction_type", "'loan','return','renewal','reservation','fine_payment'"),
]

CHECK_ENUMS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, 'enum:{c}' AS constraint_name,
               {f"CAST({k} AS VARCHAR)" if k else "CAST(book_id AS VARCHAR) || '|' || CAST(author_id AS VARCHAR)"}
               AS row_key, {c} AS value
        FROM {t} WHERE {c} IS NOT NULL AND lower(strip_accents(rtrim({c}))) NOT IN ({labels})"""
    for t, k, c, labels in _ENUMS
)

_LENGTHS = [
    ("categories", "category_id", "category_name", 100),
    ("staff", "staff_id", "employee_id", 20), ("staff", "staff_id", "first_name", 50),
    ("staff", "staff_id", "last_name", 50), ("staff", "staff_id", "email", 100),
    ("members", "member_id", "first_name", 50), ("members", "member_id", "last_name", 50),
    ("members", "member_id", "email", 100), ("members", "member_id", "phone", 20),
    ("authors", "author_id", "first_name", 50), ("authors", "author_id", "last_name", 50),
    ("authors", "author_id", "nationality", 50),
    ("books", "book_id", "isbn", 13), ("books", "book_id", "title", 200), ("books", "book_id", "subtitle", 200),
    ("books", "book_id", "publisher", 100), ("books", "book_id", "language", 50),
    ("books", "book_id", "location_shelf", 20),
    ("fines", "fine_id", "reason", 100),
]

CHECK_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, 'length:{c}' AS constraint_name, CAST({k} AS VARCHAR) AS row_key, {c} AS value
        FROM {t} WHERE length({c}) > {n}"""
    for t, k, c, n in _LENGTHS
)

CHECK_JSON_SQL = """
SELECT 'transaction_log' AS table_name, 'json:details' AS constraint_name, CAST(log_id AS VARCHAR) AS row_key,
       details AS value
FROM transaction_log WHERE details IS NOT NULL AND NOT coalesce(json_valid(details), false)
"""

_REQUIRED = [
    ("categories", "category_id", ["category_id", "category_name"]),
    ("staff", "staff_id", ["staff_id", "employee_id", "first_name", "last_name", "email", "role", "hire_date"]),
    ("members", "member_id", ["member_id", "first_name", "last_name", "email", "registration_date"]),
    ("authors", "author_id", ["author_id", "first_name", "last_name"]),
    ("books", "book_id", ["book_id", "title"]),
    ("book_authors", None, ["book_id", "author_id"]),
    ("copies", "copy_id", ["copy_id", "book_id"]),
    ("loans", "loan_id", ["loan_id", "member_id", "book_id", "loan_date", "due_date"]),
    ("reservations", "reservation_id", ["reservation_id", "member_id", "book_id", "expiry_date"]),
    ("fines", "fine_id", ["fine_id", "member_id", "amount", "reason", "fine_date"]),
    ("payments", "payment_id", ["payment_id", "member_id", "amount_cents", "received_at"]),
    ("transaction_log", "log_id", ["log_id", "transaction_type"]),
]

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, 'not_null:{c}' AS constraint_name,
               {f"CAST({k} AS VARCHAR)" if k else "CAST(book_id AS VARCHAR) || '|' || CAST(author_id AS VARCHAR)"}
               AS row_key, CAST(NULL AS VARCHAR) AS value
        FROM {t} WHERE {c} IS NULL"""
    for t, k, cols in _REQUIRED for c in cols
)

INTEGRITY_VIOLATIONS_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({q})" for q in (
        CHECK_NOT_NULL_SQL, CHECK_PRIMARY_KEY_SQL, CHECK_UNIQUE_SQL, CHECK_UNIQUE_COLLATED_SQL,
        CHECK_UNIQUE_EXPRESSION_SQL, CHECK_FOREIGN_KEYS_SQL, CHECK_PREDICATES_SQL, CHECK_ENUMS_SQL,
        CHECK_TYPES_SQL, CHECK_JSON_SQL))

AUDIT_CATALOG_SQL = (
    "WITH declared(table_name, constraint_name) AS (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t, c in declared_constraints())
    + "), v AS (" + INTEGRITY_VIOLATIONS_SQL + ") "
    "SELECT d.table_name, d.constraint_name, count(v.table_name) AS violations FROM declared d "
    "LEFT JOIN v ON v.table_name = d.table_name AND v.constraint_name = d.constraint_name "
    "GROUP BY 1, 2"
)

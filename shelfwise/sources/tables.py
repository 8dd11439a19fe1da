"""Typed readers for the library tables.

Every table is read with its declared schema, so scans never infer types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.model import TABLES, TableSpec
from shelfwise.sources.text_exports import exact_cast


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a snapshot folder, read with its declared schema."""
    spec = TABLES[name]
    return spark.read.schema(spec.struct()).parquet(table_path(root, name))


class Tables(Mapping):
    """Lazy mapping of table name to DataFrame for one snapshot folder."""

    def __init__(self, spark: SparkSession, root: str, names: Iterable[str] | None = None):
        self.spark = spark
        self.root = root
        self._names = list(names) if names is not None else list(TABLES)
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def load_typed(spark: SparkSession, spec: TableSpec, path: str, fmt: str = "parquet",
               **options: str) -> tuple[DataFrame, DataFrame]:
    """Read files of any format into a table's shape.

    Returns ``(typed, rejected)``: ``typed`` has the declared column types;
    ``rejected`` holds the raw rows where a non-NULL value does not convert,
    with the names of the failing columns in ``failed_columns``.  Columns
    missing from the files come back as NULL.  Text converts only if the value
    says the same as the text (see :func:`shelfwise.sources.text_exports.exact_cast`).
    """
    raw = spark.read.format(fmt).options(**options).load(path)
    present = {f.name: f.dataType for f in raw.schema.fields}
    casts, fails = {}, []
    for c in spec.columns:
        if c.name in present:
            text = isinstance(present[c.name], StringType)
            casted = exact_cast(F.col(c.name), c.dtype) if text else F.col(c.name).try_cast(c.dtype)
            casts[c.name] = casted
            fails.append(F.when(F.col(c.name).isNotNull() & casted.isNull(), F.lit(c.name)))
        else:
            casts[c.name] = F.lit(None).cast(c.dtype)
    failed = F.filter(F.array(*fails), lambda x: x.isNotNull()) if fails else F.array().cast("array<string>")
    marked = raw.withColumn("failed_columns", failed)
    typed = marked.filter(F.size("failed_columns") == 0).select(
        *[casts[c.name].alias(c.name) for c in spec.columns])
    rejected = marked.filter(F.size("failed_columns") > 0)
    return typed, rejected

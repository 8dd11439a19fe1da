"""Lossless text exports of the tables, and loading them back.

One line a row, values separated by tabs.  Inside a value a tab, line feed,
carriage return and backslash are written ``\\t``, ``\\n``, ``\\r`` and ``\\\\``;
NULL is ``\\N``, so it differs from the empty string.  Databases write and read
this form in bulk, and since a row never spans lines, large files are split
over tasks.  Dates and timestamps are ISO text in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.columns import utc_date
from shelfwise.model import TableSpec

_ESCAPES = (("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))
_DATE = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_MICROS_PER_DAY = 86_400_000_000


def iso_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text that :func:`exact_cast` reads back unchanged."""
    if isinstance(dtype, T.TimestampType):
        rest = F.pmod(F.unix_micros(c), F.lit(_MICROS_PER_DAY))

        def part(size: int, count: int | None, width: int) -> Column:
            n = F.floor(rest / size)
            return F.lpad((n % count if count else n).cast("string"), width, "0")

        clock = F.concat(part(3_600_000_000, None, 2), F.lit(":"), part(60_000_000, 60, 2), F.lit(":"),
                         part(1_000_000, 60, 2), F.lit("."), part(1, 1_000_000, 6), F.lit("Z"))
        return F.concat(utc_date(c).cast("string"), F.lit("T"), clock)
    return c.cast("string")


def exact_cast(c: Column, dtype: T.DataType) -> Column:
    """Text as a value of ``dtype`` that says the same as the text, else NULL.

    Unlike a cast, it never rounds (``1.239`` is no amount with two decimals),
    completes (``2024-02`` is no date) or trims.  Timestamps without an offset
    are in UTC.
    """
    if isinstance(dtype, T.StringType):
        return c
    value = c
    if isinstance(dtype, T.IntegralType):
        form = r"[+-]?[0-9]+"
    elif isinstance(dtype, T.DecimalType):
        form = rf"[+-]?[0-9]+(\.[0-9]{{0,{dtype.scale}}}0*)?"
    elif isinstance(dtype, T.DateType):
        form = _DATE
    elif isinstance(dtype, T.TimestampType):
        form = rf"{_DATE}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}}0*)?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?"
        value = F.when(c.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z"), c).otherwise(F.concat(c, F.lit("Z")))
    else:
        raise TypeError(f"no exact text form for {dtype.simpleString()}")
    return F.when(c.rlike(rf"\A{form}\z"), value.try_cast(dtype))


def write_text_export(df: DataFrame, path: str) -> None:
    """Export all columns of ``df``, in order."""
    fields = []
    for f in df.schema.fields:
        text = F.replace(iso_text(F.col(f"`{f.name}`"), f.dataType), F.lit("\\"), F.lit("\\\\"))
        for plain, escaped in _ESCAPES:
            text = F.replace(text, F.lit(plain), F.lit(escaped))
        fields.append(F.coalesce(text, F.lit("\\N")))
    df.select(F.concat_ws("\t", *fields).alias("value")).write.mode("overwrite").text(path)


def read_text_export(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The exported text of each column, with ``line``, the whole line, and
    ``complete``, whether it has as many values as there are ``columns``."""
    # Exploded, so that a line is split once and not again for every use of a value.
    lines = spark.read.schema("value string").option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.explode(F.array(F.split("value", "\t", -1))).alias("_v"))

    def plain(v: Column) -> Column:
        def piece(p: Column) -> Column:
            for value, escaped in _ESCAPES:
                p = F.replace(p, F.lit(escaped), F.lit(value))
            return p

        # Between escaped backslashes every other backslash begins an escape.
        text = F.array_join(F.transform(F.split(v, r"\\\\", -1), piece), "\\")
        return F.when(~F.contains(v, F.lit("\\")), v).when(v != F.lit("\\N"), text)

    return lines.select(*[plain(F.get("_v", F.lit(i))).alias(c) for i, c in enumerate(columns)], "line",
                        (F.size("_v") == len(columns)).alias("complete"))


def bad_values(spec: TableSpec) -> Column:
    """``(column_name, value)`` for each value of an exported row that does not
    convert; the whole line, without a column, when values are missing or left over."""
    found = [F.when(F.col(c.name).isNotNull() & exact_cast(F.col(c.name), c.dtype).isNull(),
                    F.struct(F.lit(c.name).alias("column_name"), F.col(c.name).alias("value")))
             for c in spec.columns if not isinstance(c.dtype, T.StringType)]
    broken = F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.col("line").alias("value")))
    return F.when(F.col("complete"), F.array_compact(F.array(*found))).otherwise(broken)


def load_text_export(spark: SparkSession, spec: TableSpec, path: str) -> tuple[DataFrame, DataFrame]:
    """``(typed, rejected)``: rows of declared types, and the rows with a value
    that does not convert: their ``line`` and ``bad``, the values to blame."""
    rows = read_text_export(spark, path, spec.column_names).withColumn("bad", bad_values(spec))
    typed = rows.filter(F.size("bad") == 0).select(*[exact_cast(F.col(c.name), c.dtype).alias(c.name) for c in spec.columns])
    return typed, rows.filter(F.size("bad") > 0).select(F.col(spec.column_names[0]).alias("row_key"), "line", "bad")

"""Column expressions shared by the operators.

All of them are built-in Spark functions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# ICU collation that ignores case, accents and trailing spaces.
COLLATION_CI_AI = "UNICODE_CI_AI_RTRIM"

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label(c: str | Column) -> Column:
    """A status label folded for comparison: lower case, trailing spaces removed.

    Labels in the tables are ASCII, where this equals comparing under the
    case-, accent- and trailing-space-insensitive collation, but it keeps a
    plain string so grouping stays hash based.
    """
    return F.lower(F.rtrim(col(c)))


def label_is(c: str | Column, value: str) -> Column:
    """True when the label equals ``value`` ignoring case and trailing spaces.
    A NULL label is never equal (the comparison is NULL, which filters out)."""
    return label(c) == F.lit(value)


def label_in(c: str | Column, values: Iterable[str]) -> Column:
    return label(c).isin(list(values))


def tidy_label(c: str | Column) -> Column:
    """Surrounding spaces removed and lower-cased, as reports group labels."""
    return F.lower(F.trim(col(c)))


def collated(c: str | Column) -> Column:
    """The value under the library's case- and accent-insensitive collation."""
    return F.collate(col(c), COLLATION_CI_AI)


def person_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    return F.trunc(utc_date(ts), "month")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let the JSON parser keep the last value of a repeated key.  Spark reads
    the setting when an expression is added to a DataFrame."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _marked_json(c: Column) -> tuple[Column, Column]:
    """The text parsed in an array in front of a hash of it, and whether the
    hash is where it belongs.  The parser ignores what follows a value; with
    the hash missing, the text was more or less than one value."""
    accept_repeated_keys(SparkSession.active())
    mark = F.xxhash64(c).cast("string")
    both = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), mark, F.lit('"]')))
    return both, F.coalesce(F.try_variant_get(both, "$[1]", "string") == mark, F.lit(False))


def json_is_valid(c: str | Column) -> Column:
    """True when the text is one JSON value (RFC 8259, surrounding white space
    allowed).  Objects with a repeated key count as valid; NULL stays NULL."""
    c = col(c)
    return F.when(c.isNotNull(), _marked_json(c)[1])


def json_value(c: str | Column) -> Column:
    """The text's JSON value as a variant; NULL when the text isn't valid."""
    both, valid = _marked_json(col(c))
    return F.when(valid, F.try_variant_get(both, "$[0]", "variant"))


def trigrams(c: str | Column) -> Column:
    """Set of trigrams of a text, as an array of distinct strings.

    Lower-case the text, split it into words of Unicode letters and digits,
    pad each word with two spaces before and one after, and take every
    three-character window.
    """
    words = F.filter(F.split(F.lower(col(c)), r"[^\p{L}\p{N}]+"), lambda w: F.length(w) > 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    windows = F.transform(
        padded,
        lambda p: F.transform(F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)),
    )
    return F.array_distinct(F.flatten(windows))


def key_text(cols: list[str]) -> Column:
    """A row key as decimal text; composite keys joined by '|'; NULL if any
    part is NULL."""
    parts = [F.col(c).cast("string") for c in cols]
    if len(parts) == 1:
        return parts[0]
    out = parts[0]
    for p in parts[1:]:
        out = F.concat(out, F.lit("|"), p)
    return out

"""Secrets in documents, found through a trigram index.

Each rule is a regular expression.  From its syntax tree follows which
three-letter strings every match must contain, as a Boolean query: all of
these groups, and of each group any of these strings.  An inverted index says
which documents have which trigrams; intersecting its postings leaves the few
documents where a rule can match, and only there the expression runs.  Rules
without a mandatory trigram, such as long hexadecimal strings, run everywhere.

All of it is built-in column functions.  Positions come from the text between
the matches: its pieces and the matches take turns, so their running length is
the start of the next match.
"""

from __future__ import annotations

import itertools
import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A kind of secret.  A match counts when its group ``group`` (0 for all of
    it) has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key: its first line with all up to its last line or, where that is
# missing, with header fields and base64 lines.  These may be indented, quoted,
# or one string with escaped line breaks.  Possessive repeats keep long keys
# off the stack.
_GAP = r"""(?:[\s>#*|"',]|\+(?=\s))"""
_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:"
        r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
        rf"|(?:{_GAP}*+[A-Z][A-Za-z-]*+:\x20[^\n\\]*+)*+(?:{_GAP}*+[A-Za-z0-9+/=\\]{{16,}}+)++"
        rf"""(?:{_GAP}++[A-Za-z0-9+/\\]++(?:=++|(?=[\r\n"',-]|$)))?(?:{_GAP}++=[A-Za-z0-9+/]{{4}})?"""
        r")?")

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"(?:gh[pousr]|github_pat)_(?:(?<=_pat_)[A-Za-z0-9_]{36,}|[A-Za-z0-9]{36,})"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", _KEY),
    Rule("url_login", r"[a-z][a-z0-9+]{1,15}://[^\s:@/]++:[^\s:@/]{3,}+@"),
)
BASE_KINDS = ("assign", "access", "hex")
STRINGS = 64  # alternatives of one piece of an expression that are followed


def mandatory_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """A Boolean query that every match satisfies: for each group, all
    trigrams of at least one member.  Lower case; empty if nothing is certain."""
    groups: list[list[frozenset[str]]] = []

    def close(strings: set[str]) -> None:
        members = sorted({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted)
        members = [m for m in members if not any(other < m for other in members)]
        if members and all(members) and members not in groups:
            groups.append(members)

    def spell(tree) -> set[str] | None:
        """All strings a sequence can match, or None if there are too many; the
        parts spelled out up to there go into the query."""
        known, whole = {""}, True
        for op, value in tree:
            name = str(op)
            if name == "LITERAL":
                part = {chr(value).lower()}
            elif name == "SUBPATTERN":
                part = spell(value[3])
            elif name == "BRANCH":
                # Inside a branch nothing is certain on its own, only the choice as a whole.
                mark = len(groups)
                options = [spell(x) for x in value[1]]
                del groups[mark:]
                part = None if None in options else set().union(*options)
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                part = {chr(v).lower() for _, v in value}
            elif name == "MAX_REPEAT" and value[1] == 1:
                mark = len(groups)
                part = spell(value[2])
                if not value[0]:
                    del groups[mark:]
                    part = None if part is None else part | {""}
            else:
                part = None
            if part is None or len(part) * len(known) > STRINGS:
                close(known)
                known, whole = part if part and len(part) <= STRINGS else {""}, False
            else:
                known = {a + b for a, b in itertools.product(known, part)}
        if not whole:
            close(known)
            return None
        return known

    # The standard library's parser of regular expressions, so that the query
    # follows from the same text as the scan.
    strings = spell(re._parser.parse(pattern))
    if strings:
        close(strings)
    return groups


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, doc_id, version)`` of the trigrams that rules ask
    for, over whole lower-cased texts."""
    low = docs.select("doc_id", F.xxhash64("text").alias("version"), F.lower("text").alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", "version", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Intersect postings: for each text, the kinds whose query it satisfies."""
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}

    def has(members: list[frozenset[str]]) -> Column:
        every = [reduce(Column.__and__, [F.array_contains("trigrams", t) for t in sorted(m)]) for m in members]
        return reduce(Column.__or__, every)

    kinds = [F.when(reduce(Column.__and__, [has(g) for g in q]), F.lit(k)) for k, q in queries.items() if q]
    texts = index.groupBy("doc_id", "version").agg(F.collect_set("trigram").alias("trigrams"))
    return texts.select("doc_id", "version", F.array_compact(F.array(*kinds)).alias("kinds")).filter(
        F.size("kinds") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """Start, rank, end and kind of each match that counts, in code points."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(F.col("text"), rule.pattern, -1)
    hits = F.regexp_extract_all("text", pattern, F.lit(0))
    parts = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["0"])
        end = start + F.length(x["1"])
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"),
                        F.lit(rule.kind).alias("kind"))
        spans = F.when(F.length(x["2"]) >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    turns = F.slice(F.arrays_zip(gaps.alias("0"), hits.alias("1"), parts.alias("2")), F.lit(1), F.size(hits))
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans`` to every row: the secrets in its whole text, an array of
    ``(start, rank, end, kind)`` in order of position and then of the rules.

    Positions are code points from 0, the end exclusive.  Matches of one kind
    do not overlap; those of different kinds may.  Needs ``doc_id`` and
    ``text``; all columns stay, and one called ``spans`` is replaced.  Null
    and empty texts have no spans.
    """
    queries = {r.kind: mandatory_trigrams(r.pattern) for r in rules}
    trigrams = sorted({t for q in queries.values() for g in q for m in g for t in m})
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    d = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "spans"]).alias("row"),
                    "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).withColumn(
        "version", F.xxhash64("text"))
    if trigrams:
        c = candidates(trigram_index(d.select("doc_id", "text"), trigrams), rules).alias("c")
        d = d.alias("d").join(c, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                              & (F.col("d.version") == F.col("c.version")), "left").select("row", "text", "kinds")
    else:
        d = d.withColumn("kinds", F.array().cast("array<string>"))
    found = []
    for order, rule in enumerate(rules):
        possible = (F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)) if queries[rule.kind]
                    else F.col("text").rlike(rule.pattern))
        found.append(F.when(possible, _spans(rule, order)).otherwise(none))
    return d.select("row.*", F.array_sort(F.concat(*found)).alias("spans"))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with each secret replaced; overlapping ones count as one."""

    def cut(done: Column, s: Column) -> Column:
        begins = s["start"] >= done["at"]
        more = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mask))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(begins, more).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, cut, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of all documents: counts of the basic kinds, a digest of their
    positions, and all positions."""
    found = find_secrets(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

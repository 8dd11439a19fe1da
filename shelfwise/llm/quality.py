"""Quality rules: line frequency across the documents of a host.

Lines that many documents of one host share (menus, notices, footers) say
nothing about a document.  They are counted over the whole corpus and taken
out; a document that loses most of its words that way, or that fails basic
rules on its own text, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import fields, find_words, shingles, text_slices
from shelfwise.sources.tables import table_path

LINE_DOCUMENTS = 20   # of a host that may share a line, however large the host is
DEPLETED = 0.5        # share of words in removed lines that rejects a document

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _repeated_words(runs: np.ndarray, n_words: int) -> int:
    """Words inside three-word windows that occur at least twice."""
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    twice = np.zeros(n_words, dtype=bool)
    hits = np.concatenate([order[1:][same], order[:-1][same]])
    for k in range(3):
        twice[hits + k] = True
    return int(twice.sum())


def _line_key(line: bytes) -> int:
    """The same for lines that differ only in case or white space."""
    return xxhash.xxh3_64_intdigest(b" ".join(line.lower().split())) - 2**63


def _without_lines(texts: pa.Array, common: pa.Array) -> pa.Array:
    """Texts without the lines whose keys are listed for them."""
    kept = []
    for text, keys in zip(texts.to_pylist(), common.to_pylist()):
        if text and keys:
            gone = set(keys)
            text = b"\n".join(x for x in text.encode().split(b"\n") if _line_key(x) not in gone).decode()
        kept.append(text)
    return pa.array(kept, pa.string())


def _measures():
    out = fields("doc_id:long host:long version:long n_words:long word_chars:long n_symbols:long "
                 "n_dup_lines:long n_repeat_words:long text:string")
    out = out.append(pa.field("lines", pa.list_(pa.int64()))).append(pa.field("line_words", pa.list_(pa.int32())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words = find_words(batch.column("text"))
            runs, first = shingles(words, words.hashes(), 3)
            counts = words.counts
            # Code points are the bytes that do not continue a character.
            starts = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            chars = np.concatenate([[0], np.cumsum(starts[words.ends] - starts[words.starts])])[words.first]
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[words.data])])[words.row_bytes]
            repeated = [_repeated_words(runs[a:b], n) if n > 3 else 0
                        for a, b, n in zip(first[:-1].tolist(), first[1:].tolist(), counts.tolist())]
            copies, lines, sizes = [], [], []
            for a, b in zip(words.row_bytes[:-1].tolist(), words.row_bytes[1:].tolist()):
                used = [x for x in words.data[a:b].tobytes().split(b"\n") if x.strip()]
                copies.append(len(used) - len(set(used)))
                sums: dict[int, int] = {}
                for x in used:
                    key = _line_key(x)
                    sums[key] = sums.get(key, 0) + len(x.split())
                lines.append(list(sums))
                sizes.append(list(sums.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), batch.column("version"), pa.array(counts),
                 pa.array(np.diff(chars)), pa.array(np.diff(symbols)), pa.array(copies, pa.int64()),
                 pa.array(repeated, pa.int64()), batch.column("text"), pa.array(lines, out.field("lines").type),
                 pa.array(sizes, out.field("line_words").type)], schema=out)

    return run


def judge_quality(docs: DataFrame, host: str = "source", line_documents: int = LINE_DOCUMENTS,
                  depleted: float = DEPLETED) -> DataFrame:
    """Measure documents and judge them by the lines they share with others.

    Takes ``doc_id``, ``text`` and the ``host`` column and returns, per input
    row: ``doc_id``; ``n_words``; ``word_chars`` (characters in words);
    ``n_symbols`` (of ``#*$%&|<>``); ``n_dup_lines`` (lines equal to an earlier
    one of the text); ``n_repeat_words`` (words in three-word windows that
    occur twice or more); ``n_common_words`` (words in lines that more than
    ``line_documents`` of the host's documents have, compared without case or extra white space);
    ``kept_text`` (the text without these lines); ``base_failed`` (under 50 words, or over half of them repeated) and
    ``kept``.  A document is kept unless ``base_failed`` or unless more than
    ``depleted`` of its words are in such common lines.

    Null texts have no words and fail.  Documents without a host form one host.
    Rows that repeat an id count once for a line; rows without an id add
    nothing to line counts but are judged.  An empty table gives an empty
    result.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col(host).isNull(), F.col(host)).alias("host"),
        F.xxhash64("text").alias("version"), F.col("text").cast("string").alias("text"))
    measured = texts.mapInArrow(
        _measures(), "doc_id long, host long, version long, n_words long, word_chars long, n_symbols long, "
                     "n_dup_lines long, n_repeat_words long, text string, lines array<long>, line_words array<int>")
    lines = measured.select("doc_id", "host", "version", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    lines = lines.select("doc_id", "host", "version", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    common = lines.groupBy("host", "line").agg(F.count_distinct("doc_id").alias("n")).filter(
        F.col("n") > line_documents).select("host", "line")
    # As a set, since rows can be repeated.
    lost = lines.join(common, ["host", "line"]).groupBy("doc_id", "host", "version").agg(
        F.collect_set(F.struct("line", "words")).alias("c")).select(
        "doc_id", "host", "version", F.col("c.line").alias("common"),
        F.aggregate("c.words", F.lit(0).cast("long"), lambda n, x: n + x).alias("n_common_words"))
    m, x = measured.drop("lines", "line_words").alias("m"), lost.alias("x")
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"x.{c}")) for c in ("doc_id", "host", "version")]
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return m.join(x, same, "left").select(
        "m.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.coalesce("n_common_words", F.lit(0)).alias("n_common_words"),
        F.arrow_udf(_without_lines, "string")("text", "common").alias("kept_text"), failed.alias("base_failed")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_common_words") <= F.col("n_words") * depleted))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures, verdict and a digest of the kept text of every document."""
    judged = judge_quality(spark.read.parquet(table_path(tables_dir, "documents")))
    return judged.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")

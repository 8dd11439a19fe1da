"""Exact token counts at every prefix of a text.

For a byte-pair encoding, the tokens of a prefix are the tokens of a shorter
prefix plus one last token, and that last token is the only vocabulary entry
at the end of the prefix that the encoder would really place after its
predecessor.  Dynamic programming over these last tokens gives the count at
every prefix in one pass.  The result is stored as one signed byte a
character (the change from the prefix before), so later questions -- how long
is the text, where does a budget of n tokens run out -- need no encoding.

The vocabulary has no piece that goes across a space or a line break, so the
table of a word holds wherever the word stands; workers keep the tables of
recent words.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import fields, text_slices
from shelfwise.sources.tables import table_path

LIMIT = 4096             # tokens that fit the model
WORDS_KEPT = 1_000_000   # word tables a worker remembers
SPACE = "▁"         # how the vocabulary writes a space


class PrefixCounter:
    """Token counts of all prefixes under one SentencePiece BPE model."""

    def __init__(self, model_file: str):
        import sentencepiece

        self._model = m = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self._names = [m.id_to_piece(i) for i in range(m.get_piece_size())]
        self._ids = {piece: i for i, piece in enumerate(self._names)
                     if not (m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i))}
        # Lengths of the longer pieces by their last three characters, longest first.
        self._lengths: dict[str, list[int]] = {}
        for piece in sorted(self._ids, key=len, reverse=True):
            if len(piece) >= 3:
                lengths = self._lengths.setdefault(piece[-3:], [])
                if len(piece) not in lengths:
                    lengths.append(len(piece))
        self._follows: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether the encoder keeps these two tokens apart side by side."""
        if len(self._follows) > 2 * WORDS_KEPT:
            self._follows.clear()
        # A line break merges with nothing, which keeps the leading space that
        # the model adds away from the pair.
        said = self._model.encode("\n" + self._names[left] + self._names[right])[2:]
        answer = self._follows[left * len(self._names) + right] = said == [left, right]
        return answer

    def _extend(self, symbols: str, total: list[int], last: list[int]) -> None:
        """Add the prefixes of ``symbols`` that are missing in two lists: the
        number of tokens of each prefix, and its last token (-1: none that
        could merge)."""
        ids, follows, width = self._ids, self._follows, len(self._names)
        for end in range(len(total), len(symbols) + 1):
            for length in (*self._lengths.get(symbols[max(0, end - 3):end], ()), 2, 1):
                start = end - length
                piece = ids.get(symbols[start:end]) if start >= 0 else None
                if piece is None:
                    continue
                before = last[start]
                fits = before < 0 or follows.get(before * width + piece)
                if fits is None:
                    fits = self._can_follow(before, piece)
                if fits:
                    total.append(total[start] + 1)
                    last.append(piece)
                    break
            else:  # not in the vocabulary: a token for each byte, and nothing merges with it
                total.append(total[-1] + len(symbols[end - 1].encode()))
                last.append(-1)

    def counts(self, symbols: str) -> list[int]:
        """Number of tokens of each prefix of a string of vocabulary symbols."""
        total, last = [0], [-1]
        self._extend(symbols, total, last)
        return total[1:]

    def _learn(self, words: set[str]) -> None:
        """Add tables for words that are not known yet.  In sorted order, a
        word goes on from the prefix that it shares with the one before."""
        if len(self._words) > WORDS_KEPT:
            self._words.clear()
        total, last, previous = [0], [-1], ""
        for word in sorted(words.difference(self._words)):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del total[shared + 1:], last[shared + 1:]
            self._extend(word, total, last)
            self._words[word] = bytes([(b - a) & 255 for a, b in zip(total, total[1:])])
            previous = word

    def tables(self, texts: list[str]) -> list[bytes]:
        """The table of each whole text: how the token count changes from
        prefix to prefix, one signed byte a character."""
        split = [_words(t) for t in texts]
        self._learn(set().union(*split))
        out = []
        for words in split:
            changes = b"".join(map(self._words.__getitem__, words))
            # The space that the model adds belongs to the first character.
            out.append(bytes([(changes[0] + changes[1]) & 255]) + changes[2:] if changes else b"")
        return out


def count_tokens(changes: bytes) -> int:
    """Tokens of the whole text that a table describes."""
    return int(np.frombuffer(changes, np.int8).sum(dtype=np.int64))


def _words(text: str) -> list[str]:
    """Words with the run of spaces or the line break before them, as the
    vocabulary writes them; runs of spaces stay whole."""
    if not text:
        return []
    joined = SPACE + text.replace(" ", SPACE)
    if "\0" not in text and SPACE + SPACE not in joined:
        return joined.replace("\n", "\0\n").replace(SPACE, "\0" + SPACE)[1:].split("\0")
    at = [0] + [i for i in range(1, len(joined))
                if joined[i] == "\n" or joined[i] == SPACE and joined[i - 1] != SPACE]
    return [joined[a:b] for a, b in zip(at, at[1:] + [len(joined)])]


@cache
def _counter(model_file: str) -> PrefixCounter:
    """One counter a worker process, so that later tasks know its words."""
    return PrefixCounter(model_file)


def longest_prefix(changes: bytes, budget: int) -> int:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = np.flatnonzero(np.cumsum(np.frombuffer(changes, np.int8), dtype=np.int64) <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def _tables(model_file: str, limit: int):
    out = fields("doc_id:long n_bytes:long n_tokens:long fitting_chars:long prefix_changes:binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model_file)
        for batch in (s for b in batches for s in text_slices(b, max_bytes=8_000_000)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tables = counter.tables(texts)
            totals = [count_tokens(c) for c in tables]
            fit = [len(t) if n <= limit else longest_prefix(c, limit) for t, c, n in zip(texts, tables, totals)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(totals, pa.int64()), pa.array(fit, pa.int64()),
                 pa.array(tables, pa.binary())], schema=out)

    return run


def prefix_token_counts(docs: DataFrame, model_file: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of whole texts at every prefix.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns, per
    input row, ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``fitting_chars``
    (the longest prefix within ``limit`` tokens) and ``prefix_changes``: for
    each character, how much the token count of the prefix ending there
    differs from the one before.  Strings that look like special tokens are
    ordinary text, and no begin or end token is counted.  Null and empty texts
    have no tokens.  ``model_file`` must be readable on every executor.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_tables(model_file, limit), "doc_id long, n_bytes long, n_tokens long, "
                                                        "fitting_chars long, prefix_changes binary")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents and which exceed the model's limit.  The
    vocabulary is in the folder named by ``TOKENIZER_DIR``."""
    counts = prefix_token_counts(spark.read.parquet(table_path(tables_dir, "documents")),
                                 os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > LIMIT).alias("over_limit"),
                         "fitting_chars")

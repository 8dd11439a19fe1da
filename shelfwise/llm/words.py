"""Vectorised word handling on Arrow text columns.

A word is a run of characters other than the six ASCII white-space characters
(space and U+0009 to U+000D).  Words are found on the UTF-8 bytes of a column
without creating Python strings, so a task handles some ten million words a
second.  Callers work through a batch in slices of bounded size.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
HASH_BLOCK = 1 << 15     # bytes of text that are hashed at once

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_rng = np.random.default_rng(20_240_229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int, step: int = _STEP) -> np.ndarray:
    """1, s, s^2, ... for the hash step s, modulo 2^64."""
    p = np.full(max(n, 1), step, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


_POWERS = powers(2 * HASH_BLOCK)
_BACK = powers(HASH_BLOCK, pow(int(_STEP), -1, 1 << 64))


def text_slices(batch: pa.RecordBatch, column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text; a
    longer text forms a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > max_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(size)
    if start < len(sizes):
        yield batch.slice(start)


@dataclass
class Words:
    """Word positions of a text column: byte ranges in ``data``; the words of
    row r are ``first[r]`` up to ``first[r + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    row_bytes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``lower`` ignores the case of A-Z."""
        codes, out = _LOWER_CODES if lower else _BYTE_CODES, np.zeros(len(self.starts), dtype=np.uint64)
        # By blocks that stay in the processor's cache: running sums over all
        # bytes, whose differences are shifted back to the start of each word.
        blocks = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.data) + HASH_BLOCK, HASH_BLOCK)))
        for i, j in itertools.pairwise(blocks):
            first, end = self.starts[i], self.ends[j - 1]
            scale = _POWERS[:end - first] if end - first <= len(_POWERS) else powers(end - first)
            sums = np.zeros(end - first + 1, dtype=np.uint64)
            np.cumsum(codes[self.data[first:end]] * scale, out=sums[1:])
            starts, ends = self.starts[i:j] - first, self.ends[i:j] - first
            out[i:j] = (sums[ends] - sums[starts]) * _BACK[starts] + (ends - starts).astype(np.uint64)
        return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte offset of each row."""
    texts = pc.fill_null(texts, "")
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    buffers = texts.buffers()
    if not len(texts) or buffers[1] is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(buffers[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array) -> Words:
    """The words of every row; a null text has none."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    finish = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges + 1]
    finish[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets), offsets)


def shingles(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a row, and where each row's
    begin.  A row with fewer words (but some) has its whole sequence as one."""
    counts = words.counts
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    scale = powers(width + 1)
    at = np.arange(int(first[-1])) + np.repeat(words.first[:-1] - first[:-1], sizes)
    length = np.repeat(np.minimum(counts, width), sizes)
    out = scale[width] * length.astype(np.uint64)
    last = len(hashes) - 1
    for k in range(width):
        part = hashes[np.minimum(at + k, last)] * scale[k] if len(at) else out
        out = out + np.where(length > k, part, np.uint64(0))
    return mix(out), first


def fields(schema: str) -> pa.Schema:
    """An Arrow schema from ``name:type`` pairs, for building output batches."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
             "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(n, kinds[t]) for n, t in (x.split(":") for x in schema.split())])

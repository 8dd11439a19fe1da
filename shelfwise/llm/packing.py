"""Packing documents into sequences of fixed length by a grouping genetic
algorithm.

The pieces of all documents are dealt at random over districts of bounded
size.  In each district several islands evolve their own packings: a crossover
injects whole well-filled sequences of one parent into the other, drops the
sequences there that hold the same pieces, and puts displaced pieces back by
best fit.  After each epoch the best packing of an island moves on to the next
island.  Sequences that are still not full enough are dissolved at the end and
packed again together with those of other districts.
"""

from __future__ import annotations

import bisect
import os
import random
import struct
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import fields, text_slices
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import table_path

CAPACITY = 4096
DISTRICT = 2000      # pieces packed together
ISLANDS = 4
EPOCHS = 2           # ending with a migration each
GENERATIONS = 6      # crossovers an island tries in an epoch
WORDS_KEPT = 1_000_000   # a worker remembers their token ids

Packing = list[list[int]]


class WordEncoder(dict):
    """Token ids of whole texts under a tokenizer that ignores case and never
    joins words across white space.  Each word is encoded once and remembered,
    as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        super().__init__()
        self._tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: bytes) -> bytes:
        ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        said = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return said

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text."""
        if len(self) > WORDS_KEPT:
            self.clear()
        return [b"".join(map(self.__getitem__, (t or "").encode().lower().split())) for t in texts]


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder a worker process, so that later tasks know its words."""
    return WordEncoder(tokenizer_file)


_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _pieces(tokenizer_file: str, end_id: int, capacity: int, with_ids: bool):
    out = fields("doc_id:long piece:int start:long length:long ids_crc32:long" + " ids:binary" * with_ids)
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in (s for b in batches for s in text_slices(b)):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids += end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at: at + 4 * capacity]
                    rows.append((doc, k, at // 4, len(part) // 4, zlib.crc32(part)) + (part,) * with_ids)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    return run


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY,
                     with_ids: bool = True) -> DataFrame:
    """Encode whole texts, end each with ``end_id`` and cut only those longer
    than ``capacity``: ``doc_id``, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32`` and, if asked for, ``ids`` (little-endian 32-bit numbers).
    A null text is empty, so its one piece holds only ``end_id``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pieces(tokenizer_file, end_id, capacity, with_ids),
                            _PIECE + ", ids binary" * with_ids)


def best_fit(items: list[int], sizes: list[int], capacity: int, bins: Packing) -> Packing:
    """Put items, largest first, into the fullest bin with room for them."""
    room = sorted((capacity - sum(sizes[i] for i in b), k) for k, b in enumerate(bins))
    for i in sorted(items, key=lambda i: -sizes[i]):
        at = bisect.bisect_left(room, (sizes[i], -1))
        if at < len(room):
            left, k = room.pop(at)
            bins[k].append(i)
        else:
            left, k = capacity, len(bins)
            bins.append([i])
        if left > sizes[i]:
            bisect.insort(room, (left - sizes[i], k))
    return bins


def fitness(bins: Packing, sizes: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins are better; among equals, those with fuller full bins."""
    return -len(bins), sum((sum(sizes[i] for i in b) / capacity) ** 2 for b in bins)


def crossover(one: Packing, two: Packing, sizes: list[int], capacity: int, rng: random.Random) -> Packing:
    """Inject well-filled bins of ``two`` into ``one`` and repair."""
    filled = [b for b in two if sum(sizes[i] for i in b) >= 0.995 * capacity]
    injected = [b for b in filled if rng.random() < 0.5]
    taken = {i for b in injected for i in b}
    kept, displaced = [list(b) for b in injected], []
    for b in one:
        clash = not taken.isdisjoint(b)
        # Poorly filled bins are opened too, to give displaced pieces a place.
        if clash or sum(sizes[i] for i in b) < 0.97 * capacity and rng.random() < 0.5:
            displaced += [i for i in b if i not in taken]
        else:
            kept.append(list(b))
    return best_fit(displaced, sizes, capacity, kept)


def evolve(sizes: list[int], capacity: int, seed: int) -> Packing:
    """The best packing that the islands of one district find."""
    rng, bound = random.Random(seed), -(-sum(sizes) // capacity)

    def start(k: int) -> Packing:
        # The first island starts from plain best fit, the others from variations of it.
        loose = [i for i in range(len(sizes)) if k and rng.random() < 0.1 * k]
        held = set(loose)
        return best_fit(loose, sizes, capacity, best_fit([i for i in range(len(sizes)) if i not in held],
                                                         sizes, capacity, []))

    first = start(0)
    if len(first) <= bound:
        return first
    islands = [[first, start(k)] for k in range(1, ISLANDS + 1)]

    def value(bins: Packing) -> tuple[int, float]:
        return fitness(bins, sizes, capacity)

    for _ in range(EPOCHS):
        for people in islands:
            for _ in range(GENERATIONS):
                one, two = rng.sample(people, 2)
                people.append(crossover(one, two, sizes, capacity, rng))
                people.sort(key=value, reverse=True)
                del people[3:]
            if len(people[0]) <= bound:
                return people[0]
        best = [people[0] for people in islands]
        for k, people in enumerate(islands):
            people[-1] = best[k - 1]
    return max((people[0] for people in islands), key=value)


def _pack(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        # A fixed order, so that a task that runs again packs alike.
        order = np.lexsort([table.column(c).to_numpy() for c in ("ids_crc32", "piece", "doc_id", "length")])
        table = table.take(pa.array(order))
        sizes = table.column("length").to_pylist()
        slot, offset, filled = (np.zeros(len(sizes), dtype=np.int64) for _ in range(3))
        for k, b in enumerate(evolve(sizes, capacity, len(sizes))):
            ends = np.cumsum([sizes[i] for i in b])
            slot[b], offset[b], filled[b] = k, ends - [sizes[i] for i in b], ends[-1]
        for name, values in (("slot", slot), ("offset", offset), ("filled", filled)):
            table = table.append_column(name, pa.array(values))
        return table

    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, district: int = DISTRICT) -> DataFrame:
    """Place pieces (``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``) in as few sequences of ``capacity`` as the search finds.

    Adds ``sequence_id`` and ``offset``; a sequence has no gaps.  Tables of one
    district or less are packed as a whole.  An empty table stays empty.
    """
    checkpoint_dir(pieces.sparkSession)
    open_pieces = pieces.select("doc_id", "piece", "start", "length", "ids_crc32").checkpoint()
    done, round_, before = None, 0, None
    while True:
        districts = -(-open_pieces.count() // district) or 1
        # The rows are on disk, so their numbers are the same if a task runs again.
        # A number is a partition and a place in it; each partition deals its rows
        # out from a district of its own, so that all districts get alike many.
        row = F.monotonically_increasing_id()
        dealt = F.pmod(F.xxhash64(F.shiftright(row, 33), F.lit(round_)), F.lit(districts)) + row.bitwiseAND(2**33 - 1)
        packed = open_pieces.withColumn("district", F.pmod(dealt, F.lit(districts))).groupBy("district").applyInArrow(
            _pack(capacity), _PIECE + ", district long, slot long, offset long, filled long")
        # Room for 2^24 sequences of a district, 2^32 districts and 2^7 rounds.
        number = F.lit(round_ << 56) + F.shiftleft("district", 24) + F.col("slot")
        packed = packed.select(*open_pieces.columns, number.alias("sequence_id"), "offset", "filled").checkpoint()
        full = packed if districts == 1 else packed.filter(F.col("filled") >= 0.99 * capacity)
        if districts > 1:
            left = packed.filter(F.col("filled") < 0.99 * capacity)
            # Every sequence has one piece at its start.
            sequences, taken = packed.filter("offset = 0").agg(
                F.count(F.lit(1)), F.count_if(F.col("filled") >= 0.99 * capacity)).first()
            if before is not None and sequences >= before:   # dealing them anew saved nothing
                full = packed
        done = full if done is None else done.unionByName(full)
        if full is packed:
            return done.drop("filled")
        open_pieces, round_, before = left.select(*open_pieces.columns), round_ + 1, sequences - taken


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize whole documents and pack them into sequences of at most
    ``capacity`` tokens.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns one
    row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut.  Null texts are empty;
    repeated rows and rows without an id are packed like any other.
    ``tokenizer_file`` must be readable on every executor.
    """
    return pack_pieces(tokenized_pieces(docs, tokenizer_file, end_id, capacity, with_ids=False), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences.  The vocabulary is in the
    folder named by ``TOKENIZER_DIR``."""
    return pack_documents(spark.read.parquet(table_path(tables_dir, "documents")),
                          os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

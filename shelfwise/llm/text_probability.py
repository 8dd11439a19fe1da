"""Probability of texts under a context-mixing language model.

A text is its lower-cased words and one end mark.  Frequent words have a binary
code each, all others share one.  At every word, in order, the bits of its code
are predicted by context mixing: predictors look up in hashed tables what
followed the kind of document and the last one or two words; their opinions
are added up on the logistic scale with weights that a gate (how often these
contexts were seen) selects, and a last table corrects the sum by how such sums
turned out before.  Which of the other words it is, three layers tell, each
falling back on the next for what it has not seen often:

* word counts in documents of the same kind (kinds are groups of frequent words
  that occur together, which mostly tells languages apart),
* word counts in all documents,
* a spelling model, which mixes contexts in the same way for the bits of a
  word's letters: those of the last zero to five letters, with the bits of the
  letter known so far as the gate.

Tables and counts are gathered from all training documents.  The weights are
learned online: every task runs once over its words and adjusts them after each
batch, and the results are averaged.
"""

from __future__ import annotations

import heapq
import itertools
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.words import fields, find_words, mix, text_slices
from shelfwise.session import checkpoint_dir
from shelfwise.sources.tables import table_path

ORDERS = 6               # predictors: contexts of 0 to 5 letters
TABLE_BITS = 19          # slots of a predictor's table, as a power of two
KINDS = 16               # kinds of documents, at most
FREQUENT = 6             # most frequent words of a document that speak for its kind
MARKERS = 64             # words that tell kinds apart
ALIKE = 0.05             # mean cosine of the documents of two groups of markers that are one kind
COMMON_WORDS = 150_000   # frequent words that tasks get as a table, at most; others are joined
BATCH = 1 << 14          # letters between two adjustments of the weights
LEVELS = 33              # steps of the last correction
END = b"\n"              # the end mark; no word has a line break
CODED = 255              # most frequent words, with a code each
WORD_ORDERS = 3          # predictors of codes: contexts of 0 to 2 words
CHUNK = 1 << 14          # words between two adjustments of the weights
_SLOTS = 1 << TABLE_BITS


def _frequent(words: Counter) -> list[bytes]:
    least = sorted(words.values())[-FREQUENT:][:1]
    return sorted((w for w, n in words.items() if n >= least[0]), key=lambda w: (-words[w], w))[:FREQUENT]


def most_marked(kind: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The kind whose markers each text has most of, from the kind that each
    word stands for, or -1, and the row of its text."""
    votes = np.flatnonzero(kind >= 0)
    return np.bincount(row[votes] * KINDS + kind[votes], minlength=rows * KINDS).reshape(rows, KINDS).argmax(1)


def list_words(texts: pa.Array, markers: dict[bytes, int]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of a text column and the end mark; for every word and
    end mark in it, which of them it is and the row of its text; and the kind of
    each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    found = split.flatten()
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    some = pc.greater(pc.binary_length(found), 0)  # white space at either end of a text leaves an empty one
    found, row = found.filter(some).dictionary_encode(), row[some.to_numpy(zero_copy_only=False)]
    words, which = found.dictionary.cast(pa.binary()), found.indices.to_numpy()
    marker = pc.fill_null(pc.index_in(words, pa.array(list(markers), pa.binary())), -1).to_numpy()
    kinds = most_marked(np.array([*markers.values(), -1])[marker][which], row, len(texts))
    return (pa.concat_arrays([words, pa.array([END], pa.binary())]), np.append(which, np.full(len(texts), len(words))),
            np.append(row, np.arange(len(texts))), kinds)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents have two words among their most frequent ones."""
    for batch in (s for b in batches for s in text_slices(b, max_bytes=8_000_000)):
        pairs: Counter = Counter()
        for text in batch.column("text").to_pylist():
            pairs.update(itertools.product(_frequent(Counter((text or "").encode().lower().split())), repeat=2))
        if pairs:
            one, two = zip(*pairs)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one, pa.binary()), pa.array(two, pa.binary()), pa.array(list(pairs.values()), pa.int64())],
                names=["a", "b", "n"])


def learn_kinds(texts: DataFrame) -> dict[bytes, int]:
    """Group the words that most documents have among their frequent ones by
    how often they do so together: the kind that each of them stands for."""
    pairs = texts.select("text").mapInArrow(_neighbours, "a binary, b binary, n long").groupBy("a", "b").agg(
        F.sum("n").alias("n")).checkpoint()
    top = pairs.filter("a = b").orderBy(F.desc("n"), "a").select("a").limit(MARKERS)
    words = sorted(bytes(r["a"]) for r in top.collect())
    at = {w: i for i, w in enumerate(words)}
    together = np.zeros((len(words), len(words)))
    markers = F.broadcast(top)
    for r in pairs.join(markers, "a", "left_semi").join(markers.withColumnRenamed("a", "b"), "b", "left_semi").collect():
        together[at[bytes(r["a"])], at[bytes(r["b"])]] = r["n"]
    scale = np.sqrt(np.diag(together))
    alike = together / np.outer(scale, scale) if len(words) else together
    groups = [[i] for i in range(len(words))]
    while len(groups) > 1:
        near = {(x, y): alike[np.ix_(groups[x], groups[y])].mean() for x, y in itertools.combinations(range(len(groups)), 2)}
        (x, y), most = max(near.items(), key=lambda e: e[1])
        if most < ALIKE and len(groups) <= KINDS:
            break
        groups[x] += groups.pop(y)
    return {words[i]: k for k, group in enumerate(groups) for i in group}


class Spelling:
    """A batch of words, each from a kind of document, as letters with their
    contexts.  Up to three letters, the context includes the kind."""

    def __init__(self, words: list[bytes], kinds: np.ndarray):
        joined = np.frombuffer(b" ".join(words) + b" ", np.uint8).astype(np.uint64)
        ends = joined == 32  # each word is closed by a space
        self.letters, self.ends = joined, np.flatnonzero(ends)
        begins = np.concatenate([[0], self.ends[:-1] + 1])
        lengths = np.diff(np.append(begins, len(joined)))
        within = np.arange(len(joined)) - np.repeat(begins, lengths)
        kind = np.repeat(kinds.astype(np.uint64) + np.uint64(1), lengths) << np.uint64(56)
        self.contexts, seen = [], np.full(len(joined), 1, dtype=np.uint64)
        self.contexts.append(mix(seen + kind))
        for k in range(1, ORDERS):
            before = np.zeros(len(joined), dtype=np.uint64)
            before[k:] = joined[:-k]
            seen = seen * np.uint64(257) + np.where(within >= k, before, 0) + np.uint64(k)
            self.contexts.append(mix(seen + kind if k <= 3 else seen))

    def bits(self, part: slice = slice(None)) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each of the eight bits: the gate, the bit, and the table slots."""
        letters = self.letters[part]
        gate = np.ones(len(letters), dtype=np.uint64)
        for shift in range(7, -1, -1):
            bit = (letters >> np.uint64(shift)) & np.uint64(1)
            slots = [((c[part] + gate) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
                     for c in self.contexts]
            yield gate.astype(np.int64), bit.astype(np.int64), slots
            gate = gate * np.uint64(2) + bit


class Mixer:
    """Bit tables, gated weights and the last correction."""

    def __init__(self, tables: np.ndarray, weights: np.ndarray | None = None, corrections: np.ndarray | None = None):
        self.tables = tables  # predictor x (times seen, times one) x slot
        self.weights = np.full((256, len(tables)), 0.3) if weights is None else weights
        self.corrections = np.zeros((LEVELS, 2)) if corrections is None else corrections
        centres = 1 / (1 + np.exp(-np.linspace(-16, 16, LEVELS)))
        self._refined = (self.corrections[:, 1] + 100 * centres) / (self.corrections[:, 0] + 100)

    @staticmethod
    def _log_odds(seen: np.ndarray, ones: np.ndarray) -> np.ndarray:
        ones = np.maximum(ones, 0)
        return np.log((ones + np.float32(0.4)) / (np.maximum(seen - ones, 0) + np.float32(0.4)))

    def _mixed(self, gate: np.ndarray, opinions: list[np.ndarray]) -> np.ndarray:
        weights = self.weights.T.astype(np.float32)
        return np.clip(sum(weights[k][gate] * x for k, x in enumerate(opinions)), -16, 16)

    def _level(self, odds: np.ndarray) -> np.ndarray:
        return np.rint((odds + 16) * ((LEVELS - 1) / 32)).astype(np.int64)

    def _adjust(self, gate: np.ndarray, bit: np.ndarray, opinions: list[np.ndarray]) -> None:
        odds = self._mixed(gate, opinions)
        error = bit - 1 / (1 + np.exp(-odds))
        seen = np.bincount(self._level(odds) * 2 + bit, minlength=2 * LEVELS).reshape(-1, 2)
        self.corrections += np.stack([seen.sum(1), seen[:, 1]], 1)
        order, sizes = np.argsort(gate.astype(np.uint8), kind="stable"), np.bincount(gate, minlength=256)
        gates, error = np.flatnonzero(sizes), error[order]
        first = (np.cumsum(sizes) - sizes)[gates]
        for k, opinion in enumerate(opinions):
            opinion = opinion[order].astype(np.float64)
            slope, bend = np.add.reduceat(error * opinion, first), np.add.reduceat(opinion ** 2, first)
            self.weights[gates, k] += slope / (len(opinions) * (bend / 4 + 50))

    def _log10(self, gate: np.ndarray, bit: np.ndarray, opinions: list[np.ndarray]) -> np.ndarray:
        odds = self._mixed(gate, opinions)
        one = 0.5 / (1 + np.exp(-odds)) + 0.5 * self._refined[self._level(odds)]
        return np.log10(np.where(bit == 1, one, 1 - one))


class SpellingMixer(Mixer):
    """The spelling model."""

    def __init__(self, tables: np.ndarray, weights: np.ndarray | None = None, corrections: np.ndarray | None = None):
        super().__init__(tables, weights, corrections)

        # What each slot says for a one, on the logistic scale: as it stands,
        # and without one word's own zero or one.
        seen, ones = tables[:, 0], tables[:, 1]
        self._says = self._log_odds(seen, ones)
        self._rest_says = np.stack([self._log_odds(seen - 1, ones), self._log_odds(seen - 1, ones - 1)], 2).reshape(len(tables), -1)

    def learn(self, words: list[bytes], kinds: np.ndarray) -> None:
        """Go once over the words, adjusting weights after each batch."""
        spelling = Spelling(words, kinds)
        for start in range(0, len(spelling.letters), BATCH):
            for gate, bit, slots in spelling.bits(slice(start, start + BATCH)):
                self._adjust(gate, bit, [says.take(2 * at + bit) for says, at in zip(self._rest_says, slots)])

    def log10(self, words: list[bytes], kinds: np.ndarray) -> np.ndarray:
        """Decimal logarithm of the probability of each word's spelling."""
        spelling = Spelling(words, kinds)
        total = np.zeros(len(spelling.letters))
        for gate, bit, slots in spelling.bits():
            total += self._log10(gate, bit, [says.take(at) for says, at in zip(self._says, slots)])
        return np.add.reduceat(total, np.concatenate([[0], spelling.ends[:-1] + 1]))


class Codes:
    """Binary codes of frequent words, shorter for more frequent ones, and one
    code for all others.  A code is a path through a tree: nodes and bits."""

    def __init__(self, words: list[bytes], uses: list[int], others: int, markers: dict[bytes, int]):
        self.words = frozenset(words)
        self._kinds = np.array([-1, *[markers.get(w, -1) for w in words]])
        hashes = find_words(pa.array([w.decode() for w in words if w != END], pa.string())).hashes()
        of = np.array([i for i, w in enumerate(words, 1) if w != END], dtype=np.int64)
        order = np.argsort(hashes)
        self._hashes, self._symbols = hashes[order], of[order]
        self._end = words.index(END) + 1 if END in self.words else 0
        heap, above = [(n, i) for i, n in enumerate([others, *uses])], {}
        heapq.heapify(heap)
        node = len(heap)
        while len(heap) > 1:
            (m, zero), (n, one) = heapq.heappop(heap), heapq.heappop(heap)
            above[zero], above[one] = (node, 0), (node, 1)
            heapq.heappush(heap, (m + n, node))
            node += 1
        paths = []
        for at in range(len(words) + 1):
            path = []
            while at in above:
                path.append(above[at])
                at = above[at][0]
            paths.append(path[::-1])
        self._lengths = np.array([len(path) for path in paths])
        self._begins = np.cumsum(self._lengths) - self._lengths
        steps = np.array([step for path in paths for step in path], dtype=np.int64).reshape(-1, 2)
        self._nodes, self._bits = mix(steps[:, 0].astype(np.uint64)), steps[:, 1]

    def _symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._hashes):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self._hashes, hashes), len(self._hashes) - 1)
        return np.where(self._hashes[at] == hashes, self._symbols[at], 0)

    def steps(self, texts: pa.Array, kinds: np.ndarray | None = None) -> Iterator[
            tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each step of the code of each word and end mark: the row of its
        text, the bit, and the table slots."""
        found = find_words(texts)
        ends = found.first[1:] + np.arange(len(texts))
        starts = found.first[:-1] + np.arange(len(texts))
        is_word = np.ones(len(texts) + len(found.starts), dtype=bool)
        is_word[ends] = False
        hashes = np.zeros(len(is_word), dtype=np.uint64)
        hashes[is_word] = found.hashes(lower=True)
        symbols = self._symbols_of(hashes)
        symbols[ends] = self._end
        row = np.repeat(np.arange(len(texts), dtype=np.int32), ends - starts + 1)
        if kinds is None:
            kinds = most_marked(self._kinds[symbols], row, len(texts))  # all markers have a code
        seen = np.zeros(len(row), dtype=np.uint64)
        contexts = [mix(kinds.astype(np.uint64) + np.uint64(1))[row]]
        for k in range(1, WORD_ORDERS):
            seen[k:] += hashes[:-k]
            for j in range(k):  # words that have fewer than k before them
                seen[starts[starts + j <= ends] + j] = k * WORD_ORDERS + j
            seen = seen * np.uint64(0xD6E8FEB86659FD93)
            contexts.append(seen)
        for start in range(0, len(row), CHUNK):
            part = symbols[start:start + CHUNK]
            lengths = self._lengths[part]
            step = np.repeat(self._begins[part] - np.cumsum(lengths) + lengths, lengths)
            step += np.arange(len(step))
            node = self._nodes[step]
            yield np.repeat(row[start:start + CHUNK], lengths), self._bits[step], [
                ((np.repeat(c[start:start + CHUNK], lengths) + node) >> np.uint64(64 - TABLE_BITS)).view(np.int64)
                for c in contexts]


class WordMixer(Mixer):
    """Predicts the codes of words from the words before them."""

    @staticmethod
    def _often(seen: np.ndarray) -> np.ndarray:
        return (seen > 0).astype(np.uint8) + (seen > 2) + (seen > 15)

    @staticmethod
    def _gate(often: list[np.ndarray]) -> np.ndarray:
        gate = often[0]
        for level in often[1:]:
            gate = gate * np.uint8(4) + level
        return gate.astype(np.int64)

    def learn(self, codes: Codes, texts: pa.Array) -> None:
        """Go once over the texts: after each chunk, adjust weights, then count its bits.
        The tables hold both counts in one number, ones in its upper half."""
        for _, bit, slots in codes.steps(texts):
            both = [self.tables[k][at] for k, at in enumerate(slots)]
            seen = [(n & 0xFFFFFFFF).astype(np.float32) for n in both]
            self._adjust(self._gate([self._often(n) for n in seen]), bit,
                         [self._log_odds(n, (m >> 32).astype(np.float32)) for n, m in zip(seen, both)])
            step = (bit << 32) + 1
            for k, at in enumerate(slots):
                np.add.at(self.tables[k], at, step)

    def prepare(self) -> WordMixer:
        """Look up once what each slot says; for tables that don't change any more."""
        self._says = self._log_odds(self.tables[:, 0], self.tables[:, 1])
        self._seen = self._often(self.tables[:, 0])
        return self

    def log10(self, codes: Codes, texts: pa.Array, kinds: np.ndarray) -> np.ndarray:
        """Decimal logarithm of the probability of all codes of each text."""
        total = np.zeros(len(texts))
        for row, bit, slots in codes.steps(texts, kinds):
            if len(row):
                gate = self._gate([self._seen[k][at] for k, at in enumerate(slots)])
                first = row[0]
                sums = np.bincount(row - first, self._log10(gate, bit, [self._says[k][at] for k, at in enumerate(slots)]))
                total[first:first + len(sums)] += sums
        return total


def _word_counts(markers: dict[bytes, int]):
    out = fields("word:binary kind:int uses:long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b, max_bytes=8_000_000)):
            words, which, row, kinds = list_words(batch.column("text"), markers)
            learn = batch.column("learn").to_numpy(zero_copy_only=False)
            pair = kinds[row] * len(words) + which
            uses = np.bincount(pair, learn[row])
            # Words of other texts are listed too, so that they get a probability.
            listed = np.flatnonzero(np.bincount(pair))
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(listed % len(words))), pa.array(listed // len(words), pa.int32()),
                 pa.array(uses[listed].astype(np.int64))], schema=out)

    return run


PART = 1 << 13           # slots of a table that travel together
WEIGHTS = -1             # in place of a part's number: weights and corrections
LEAST_TASKS, TASK_WORDS, TASK_TOKENS = 6, 500_000, 4_000_000


def _bit_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = np.zeros((ORDERS, _SLOTS, 2), dtype=np.int64)  # zeros and ones
    for batch in batches:
        words = batch.column("word").to_pylist()
        if words:
            _, bits, slots = zip(*Spelling(words, batch.column("kind").to_numpy()).bits())
            bit = np.concatenate(bits)
            for table, at in zip(tables, zip(*slots)):
                table += np.bincount(np.concatenate(at) * 2 + bit, minlength=2 * _SLOTS).reshape(-1, 2)
    yield from _table_parts(tables.sum(2), tables[:, :, 1])


def _table_parts(seen: np.ndarray, ones: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Tables as rows for a shuffle: which slots are in use, a bit each, and their
    counts, first the lowest byte of all, then the next, as most are small and
    long runs of zeros take no room once compressed."""
    parts = np.stack([seen, ones], 1).astype("<u4").reshape(-1, PART)
    for i in np.flatnonzero(parts.any(1)):
        used = parts[i] > 0
        counts = parts[i][used].view(np.uint8).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [pa.array([i], pa.int32()), pa.array([np.packbits(used).tobytes()]), pa.array([counts.tobytes()])],
            names=["part", "slots", "counts"])


def _add_tables(table: pa.Table) -> pa.Table:
    if table.column("part")[0].as_py() == WEIGHTS:
        sums = sum(np.frombuffer(c, "<f8") for c in sorted(table.column("counts").to_pylist()))
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([sums.tobytes()])})
    total = np.zeros(PART)
    for slots, counts in zip(table.column("slots"), table.column("counts")):
        used = np.unpackbits(np.frombuffer(slots.as_py(), np.uint8)).astype(bool)
        total[used] += np.ascontiguousarray(np.frombuffer(counts.as_py(), np.uint8).reshape(4, -1).T).view("<u4")[:, 0]
    return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.astype("<f4").tobytes()])})


def learn_spelling(words: DataFrame, n_words: int) -> tuple[Broadcast, np.ndarray, np.ndarray]:
    """Tables, weights and corrections of the spelling model, from the distinct
    training words of each kind.  They have a fixed size (some ten megabytes),
    however many words they are learned from.  The tables come as the broadcast
    that tasks already have; the caller ends it.

    Each task sends tables of its own, so it takes up to ``TASK_WORDS`` words
    rather than one partition.  The weights are averaged over tasks; other
    partitions of the words give slightly other scores."""
    spark = words.sparkSession
    words = words.coalesce(max(LEAST_TASKS, -(-n_words // TASK_WORDS)))
    parts = words.mapInArrow(_bit_tables, "part int, slots binary, counts binary").groupBy("part").applyInArrow(
        _add_tables, "part int, counts binary").collect()
    tables = np.zeros((ORDERS * 2 * _SLOTS // PART, PART), dtype=np.float32)
    for row in parts:
        tables[row["part"]] = np.frombuffer(row["counts"], "<f4")
    tables = tables.reshape(ORDERS, 2, _SLOTS)
    shared = spark.sparkContext.broadcast(tables)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = SpellingMixer(shared.value), 0
        for batch in batches:
            if batch.num_rows:
                model.learn(batch.column("word").to_pylist(), batch.column("kind").to_numpy())
                n += batch.num_rows
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([model.weights.ravel().tolist()]),
                                              pa.array([model.corrections.ravel().tolist()])], names=["n", "w", "c"])

    # One small row a task; both sums below read it.
    trained = words.mapInArrow(train, "n long, w array<double>, c array<double>").checkpoint()

    def summed(column: str, scale: str) -> DataFrame:
        return trained.select(F.posexplode(column).alias("at", "v"), "n").groupBy("at").agg(
            F.sum(F.expr(scale)).alias("v"), F.sum("n").alias("n"))

    both = summed("w", "v * n").withColumn("what", F.lit("w")).unionByName(
        summed("c", "v").withColumn("what", F.lit("c"))).collect()
    weights, corrections = np.full(256 * ORDERS, 0.3), np.zeros(LEVELS * 2)
    for row in both:
        if row["what"] == "w":
            weights[row["at"]] = row["v"] / row["n"]
        else:
            corrections[row["at"]] = row["v"]
    return shared, weights.reshape(256, ORDERS), corrections.reshape(LEVELS, 2)


def learn_contexts(texts: DataFrame, codes: Codes, n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables, weights and corrections for the codes of words, from all words of
    the texts in their order.  They have a fixed size, as in the spelling model,
    and each task takes about ``TASK_TOKENS`` words."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, n = WordMixer(np.zeros((WORD_ORDERS, _SLOTS), dtype=np.int64)), 0
        for batch in (s for b in batches for s in text_slices(b)):
            model.learn(codes, batch.column("text"))
            n += len(batch)
        if n:
            yield from _table_parts(model.tables & 0xFFFFFFFF, model.tables >> 32)
            sums = np.concatenate([[n], n * model.weights.ravel(), model.corrections.ravel()])
            yield pa.RecordBatch.from_arrays(
                [pa.array([WEIGHTS], pa.int32()), pa.array([b""]), pa.array([sums.astype("<f8").tobytes()])],
                names=["part", "slots", "counts"])

    tables = np.zeros((WORD_ORDERS * 2 * _SLOTS // PART, PART), dtype=np.float32)
    weights, corrections = np.full((256, WORD_ORDERS), 0.3), np.zeros((LEVELS, 2))
    for row in texts.select("text").coalesce(max(LEAST_TASKS, -(-n_tokens // TASK_TOKENS))).mapInArrow(
            train, "part int, slots binary, counts binary").groupBy("part").applyInArrow(
            _add_tables, "part int, counts binary").collect():
        if row["part"] == WEIGHTS:
            n, *sums = np.frombuffer(row["counts"], "<f8")
            weights = np.array(sums[:weights.size]).reshape(weights.shape) / n
            corrections = np.array(sums[weights.size:]).reshape(corrections.shape)
        else:
            tables[row["part"]] = np.frombuffer(row["counts"], "<f4")
    return tables.reshape(WORD_ORDERS, 2, _SLOTS), weights, corrections


def _word_scores(model, uses: np.ndarray, distinct: np.ndarray, once: int, twice: int,
                 coded: frozenset[bytes] = frozenset(), rest: np.ndarray | None = None):
    """Base and model score of every word in every kind of document it is in.
    Words with a code score nothing here; the others share what those leave,
    ``rest`` by kind.

    ``uses`` and ``distinct`` have training tokens and distinct ones by kind,
    and those of all documents at the end; ``once`` and ``twice`` are the
    numbers of words that came up so often."""
    out = fields("word:binary kind:int known:long uses:long base:double score:double")
    n, v = int(uses[-1]), int(distinct[-1])
    tables, *weights = model
    # Each word of a kind gives up this part of one use to words that are new there.
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
    left = np.where(uses > 0, discount * distinct / np.maximum(uses, 1), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelling = SpellingMixer(tables.value, *weights)
        for batch in batches:
            words = batch.column("word").to_pylist()
            if not words:
                continue
            total = batch.column("uses").to_numpy()
            kinds = batch.column("kinds")
            at = np.repeat(np.arange(len(words)), np.diff(kinds.offsets.to_numpy()))
            kind = kinds.flatten().field("kind").to_numpy()
            local = kinds.flatten().field("uses").to_numpy()
            spelled = 10.0 ** np.maximum(spelling.log10([words[i] if words[i] != END else b"" for i in at], kind), -300)
            # Of what a kind leaves, words that are new everywhere get the share that single words have of all.
            new = np.clip(once / max(n, 1) / left[kind], 0.1, 0.95) if n else 1.0
            other = (1 - new) * (total / max(n, 1))[at] + new * spelled
            score = np.log10(np.maximum(local - discount, 0) / np.maximum(uses[kind], 1) + left[kind] * other)
            if rest is not None:
                score = np.where(np.array([w in coded for w in words])[at], 0.0, score - np.log10(rest[kind]))
            base = np.log10((total + 1) / (n + v + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(pa.array(at)), pa.array(kind), pa.array((total[at] > 0).astype(np.int64)),
                 pa.array(local), pa.array(base[at]), pa.array(score)], schema=out)

    return run


def _left_by(top: list, n_kinds: int, scores) -> np.ndarray:
    """The probability that these words leave to all others, by kind of document."""
    if not top:
        return np.ones(n_kinds)
    uses = [{k["kind"]: k["uses"] for k in r["kinds"]} for r in top]
    batch = pa.RecordBatch.from_pydict({
        "word": pa.array([bytes(r["word"]) for r in top], pa.binary()), "uses": [r["uses"] for r in top],
        "kinds": [[{"kind": k, "uses": u.get(k, 0)} for k in range(n_kinds)] for u in uses]})
    (found,) = scores(iter([batch]))
    taken = np.bincount(found.column("kind").to_numpy(), 10.0 ** found.column("score").to_numpy(), minlength=n_kinds)
    return np.maximum(1 - taken, 1e-9)


def _sums(common, contexts, codes: Codes, markers: dict[bytes, int]):
    """Totals of each text over codes and common words, and its other words."""
    out = fields("doc_id:long held_out:boolean kind:int n_bytes:long n_tokens:long n_known:long "
                 "base:double score:double")
    counted = pa.struct([("word", pa.binary()), ("n", pa.int64())])
    out = out.append(pa.field("others", pa.list_(counted)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, dict[bytes, int]] = defaultdict(dict)
        for i, (word, kind) in enumerate(zip(*(common.value.column(c).to_pylist() for c in ("word", "kind")))):
            known[kind][word] = i
        # The last entry, -1, is for all other words.
        entries = [np.append(common.value.column(c).to_numpy(), 0) for c in ("known", "base", "score")]
        mixer = WordMixer(*contexts.value).prepare()
        for batch in (s for b in batches for s in text_slices(b)):
            n, (words, which, row, kinds) = len(batch), list_words(batch.column("text"), markers)
            pair = kinds[row] * len(words) + which
            uses, names = np.bincount(pair), words.to_pylist()
            entry, listed = np.full(len(uses), -1), np.flatnonzero(uses)
            entry[listed] = [known[k].get(names[w], -1) for k, w in zip(*(x.tolist() for x in divmod(listed, len(words))))]
            at = entry[pair]
            seen, base, score = (np.bincount(row, e[at], n) for e in entries)
            score += mixer.log10(codes, batch.column("text"), kinds) - np.log10(max(markers.values(), default=0) + 1)
            others, uses = np.unique((row * len(words) + which)[at < 0], return_counts=True)
            ends = np.searchsorted(others, np.arange(n + 1) * len(words))
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [words.take(pa.array(others % len(words))), pa.array(uses)], fields=list(counted)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.invert(batch.column("learn")), pa.array(kinds, pa.int32()),
                 pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64()),
                 pa.array(np.bincount(row, minlength=n)), pa.array(seen.astype(np.int64)),
                 pa.array(base), pa.array(score), listed], schema=out)

    return run


def _common_words(scores: DataFrame) -> pa.Table:
    """Scores of the words used most, by a number of uses that leaves few enough."""
    steps = scores.filter("uses > 0").groupBy(F.floor(8 * F.log2("uses")).alias("step")).count().collect()
    least, total = 0, 0
    for step, n in sorted(steps, reverse=True):
        total += n
        if total > COMMON_WORDS:
            least = step + 1
            break
    return scores.filter((F.col("uses") > 0) & (F.floor(8 * F.log2("uses")) >= least)).select(
        "word", "kind", "known", "base", "score").toArrow()


def score_texts(docs: DataFrame, learn: F.Column) -> DataFrame:
    """Score whole texts under a model learned from the rows where ``learn``.

    Takes ``doc_id`` and ``text`` and returns, per input row, ``doc_id``,
    ``held_out`` (not learned from), ``n_tokens`` (words and one end mark),
    ``n_known`` (of them in training texts), ``train_tokens``, ``base_score``
    (log10 probability under training word counts plus one), ``score`` (log10
    probability under the mixing model) and ``bits_per_byte``.  A null text is
    empty: only the end mark.  Repeated rows count as often as they come.  With
    nothing to learn from, all words are unknown and spelled letter by letter.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(learn, F.lit(True)).alias("learn"), F.col("text").cast("string").alias("text"))
    markers = learn_kinds(texts.filter("learn"))
    vocabulary = texts.select("learn", "text").mapInArrow(_word_counts(markers), "word binary, kind int, uses long").groupBy(
        "word", "kind").agg(F.sum("uses").alias("uses")).groupBy("word").agg(
        F.sum("uses").alias("uses"), F.collect_list(F.struct("kind", "uses")).alias("kinds")).checkpoint()

    uses, distinct = np.zeros(KINDS + 1), np.zeros(KINDS + 1)
    for row in vocabulary.filter("uses > 0").select("uses", F.explode("kinds").alias("k")).groupBy("k.kind").agg(
            F.sum("k.uses").alias("uses"), F.count_if(F.col("k.uses") > 0).alias("n")).collect():
        uses[row["kind"]], distinct[row["kind"]] = row["uses"], row["n"]
    seen = vocabulary.agg(*[F.count_if(F.expr(f"uses {x}")).alias(n) for n, x in (
        ("distinct", "> 0"), ("once", "= 1"), ("twice", "= 2"))]).first()
    uses[-1], distinct[-1] = uses.sum(), seen["distinct"]

    model = learn_spelling(vocabulary.filter(F.col("word") != F.lit(END)).select(
        "word", F.explode("kinds").alias("k")).filter("k.uses > 0").select("word", "k.kind"), int(distinct[:-1].sum()))
    known = uses, distinct, seen["once"], seen["twice"]
    marks = F.col("word").isin(*map(F.lit, [bytearray(m) for m in markers]))
    top = vocabulary.filter("uses > 0").orderBy(marks.desc(), F.desc("uses"), "word").limit(CODED).collect()
    codes = Codes([bytes(r["word"]) for r in top], [r["uses"] for r in top],
                  int(uses[-1]) - sum(r["uses"] for r in top), markers)
    rest = _left_by(top, max(markers.values(), default=0) + 1, _word_scores(model, *known))
    contexts = spark.sparkContext.broadcast(learn_contexts(texts.filter("learn"), codes, int(uses[-1])))
    scores = vocabulary.mapInArrow(
        _word_scores(model, *known, codes.words, rest),
        "word binary, kind int, known long, uses long, base double, score double").checkpoint()
    model[0].destroy()  # every executor has a copy on disk, until told that it is done with
    common = spark.sparkContext.broadcast(_common_words(scores))

    # On disk, so that the row numbers are the same if a task runs again.
    sums = texts.mapInArrow(
        _sums(common, contexts, codes, markers),
        "doc_id long, held_out boolean, kind int, n_bytes long, n_tokens long, n_known long, base double, "
        "score double, others array<struct<word:binary,n:long>>").checkpoint().withColumn(
        "row", F.monotonically_increasing_id())
    contexts.destroy()
    common.destroy()
    rest = sums.select("row", "kind", F.explode("others").alias("o")).select("row", "kind", "o.word", "o.n").join(
        scores, ["kind", "word"]).groupBy("row").agg(
        F.sum(F.col("n") * F.col("known")).alias("more_known"), F.sum(F.col("n") * F.col("base")).alias("more_base"),
        F.sum(F.col("n") * F.col("score")).alias("more_score"))
    score = F.col("score") + F.coalesce("more_score", F.lit(0.0))
    return sums.drop("others").join(rest, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(uses[-1])).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), score.alias("score"),
        (-score / np.log10(2).item() / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"))


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)

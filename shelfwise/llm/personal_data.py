"""Personal data in documents: rules, and a tagger that learns from their spans.

Mail addresses, IP addresses, card numbers and phone numbers in their usual
form are found by rules and checked (card numbers by their check digit).  A
character-level tagger -- a bidirectional LSTM whose outputs feed a chain of
label transitions (a CRF) -- learns from labelled spans and adds what rules
miss: phone numbers without a country code, spaced or defanged addresses.

The tagger is plain numpy.  It is trained in one task from a bounded sample of
labelled windows and is some hundred kilobytes, which every task receives.  It
reads text in overlapping windows; each character takes its label scores from
the window in which it is most central, and one best path over the whole
stretch then settles all spans together.  Every kind holds a digit or an at
sign, so text far from either is never run.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.words import text_slices
from shelfwise.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:int,kind:string,end:int,found_by:string>>"
LEARN_WINDOWS = 400   # labelled windows of each kind, and without any, that training takes at most
WINDOW, STRIDE = 64, 32
CONTEXT = 24          # characters on either side of a digit or at sign that the tagger reads
PIECE = 8192          # characters of a stretch that are settled at once
STEPS, BATCH, UNITS = 260, 64, 16

# --- rules ---------------------------------------------------------------------------------------

# A match never starts inside a run of digits, and repeats give nothing back,
# so long runs take linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_SET = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _is_ip(value: str) -> bool:
    parts = [p.lstrip("0") for p in _NOT_DIGIT.split(value) if p]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _is_card(value: str) -> bool:
    """12 to 19 digits whose check digit is right (Luhn)."""
    digits = [int(x) for x in _NOT_DIGIT.sub("", value[:80])]
    if not 12 <= len(digits) <= 19:
        return False
    double = sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
    return (double + sum(digits[::-2])) % 10 == 0


def _digits(value: str) -> int:
    return len(_NOT_DIGIT.sub("", value))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the rules find, in order of position;
    ``kind`` is the place in ``KINDS``, positions are code points."""
    if not _MARK.search(text):
        return []
    found, done = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL_SET:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if _is_ip(m.group())]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() < 40 and _is_card(m.group())]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= _digits(m.group()) <= 15]
    return sorted(found)


# --- the tagger ----------------------------------------------------------------------------------

LABELS = 1 + 2 * len(KINDS)   # outside; for each kind its first character, and the others
_CODES = 130                  # ASCII, any other character, and padding
# A span goes on only after its own kind.
_ALLOWED = np.array([[j % 2 == 1 or j == 0 or i in (j, j - 1) for j in range(LABELS)] for i in range(LABELS)])
_FIRST = np.where([j == 0 or j % 2 == 1 for j in range(LABELS)], 0.0, -1e4).astype(np.float32)


def _codes(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128).astype(np.int64)


def _labels(spans: list[tuple[int, int, int]], n: int) -> np.ndarray:
    out = np.zeros(n, dtype=np.int64)
    for start, kind, end in spans:
        out[start:end] = 2 * kind + 2
        out[start:start + 1] = 2 * kind + 1
    return out


def _lstm(wx: np.ndarray, wh: np.ndarray, codes: np.ndarray, states: list | None = None) -> np.ndarray:
    """Hidden states (time, row, unit) for character codes (time, row)."""
    units = len(wh)
    h = c = np.zeros((codes.shape[1], units), dtype=np.float32)
    out = np.empty((*codes.shape, units), dtype=np.float32)
    for t, row in enumerate(codes):
        z = wx[row] + h @ wh
        gates = 0.5 * np.tanh(0.5 * z[:, :3 * units]) + 0.5
        i, f, o = gates[:, :units], gates[:, units:2 * units], gates[:, 2 * units:]
        new = np.tanh(z[:, 3 * units:])
        before, c = c, f * c + i * new
        bent = np.tanh(c)
        if states is not None:
            states.append((i, f, o, new, before, bent, h))
        h = o * bent
        out[t] = h
    return out


def _lstm_gradient(wh: np.ndarray, codes: np.ndarray, states: list, upstream: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    units = len(wh)
    dz = np.empty((*codes.shape, 4 * units), dtype=np.float32)
    dh = dc = np.zeros_like(upstream[0])
    for t in range(len(codes) - 1, -1, -1):
        i, f, o, new, before, bent, _ = states[t]
        dh = dh + upstream[t]
        dc = dc + dh * o * (1 - bent * bent)
        dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o),
                                dc * i * (1 - new * new)], axis=1)
        dh, dc = dz[t] @ wh.T, dc * f
    flat = dz.reshape(-1, 4 * units)
    chosen = np.zeros((codes.size, _CODES), dtype=np.float32)
    chosen[np.arange(codes.size), codes.ravel()] = 1
    return chosen.T @ flat, np.stack([s[6] for s in states]).reshape(-1, units).T @ flat


def _scores(w: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Label scores (time, row, label) of windows."""
    both = np.concatenate([_lstm(w["fx"], w["fh"], codes), _lstm(w["bx"], w["bh"], codes[::-1])[::-1]], axis=2)
    return both @ w["out"] + w["bias"]


def _chain_gradient(scores: np.ndarray, moves: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the negative log-likelihood of the labels ``gold``."""
    steps, rows, _ = scores.shape
    e = np.where(_ALLOWED, np.exp(moves), 0)
    ahead, back = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0] + _FIRST

    def spread(x: np.ndarray, m: np.ndarray) -> np.ndarray:
        top = x.max(axis=1, keepdims=True)
        return top + np.log(np.exp(x - top) @ m + 1e-30)

    for t in range(1, steps):
        ahead[t] = scores[t] + spread(ahead[t - 1], e)
    for t in range(steps - 2, -1, -1):
        back[t] = spread(scores[t + 1] + back[t + 1], e.T)
    top = ahead[-1].max(axis=1, keepdims=True)
    total = top + np.log(np.exp(ahead[-1] - top).sum(axis=1, keepdims=True))
    one = np.exp(ahead + back - total)
    t, r = np.indices(gold.shape)
    one[t, r, gold] -= 1
    left, right = ahead[:-1] - total, scores[1:] + back[1:]
    shift = right.max(axis=2, keepdims=True)
    pairs = np.einsum("tri,trj->ij", np.exp(left + shift), np.exp(right - shift)) * e
    np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
    return one / rows, pairs / rows


def train_tagger(windows: list[tuple[str, list[tuple[int, int, int]]]], steps: int = STEPS, seed: int = 7) -> dict[str, np.ndarray]:
    """Learn from texts of some hundred characters with their labelled spans
    ``(start, kind, end)``.  The same windows in the same order give the same
    weights.  Half of what is shown is respelled (see ``_respell``)."""
    rng = np.random.default_rng(seed)

    def rand(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) * shape[0] ** -0.5).astype(np.float32)

    w = {"fx": rand(_CODES, 4 * UNITS), "fh": rand(UNITS, 4 * UNITS), "bx": rand(_CODES, 4 * UNITS),
         "bh": rand(UNITS, 4 * UNITS), "out": rand(2 * UNITS, LABELS), "bias": np.zeros(LABELS, np.float32),
         "moves": np.zeros((LABELS, LABELS), np.float32)}
    w["fx"][:, UNITS:2 * UNITS] += 1   # remember at first
    w["bx"][:, UNITS:2 * UNITS] += 1
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        codes, gold = np.full((WINDOW, BATCH), _CODES - 1), np.zeros((WINDOW, BATCH), np.int64)
        for r in range(BATCH):
            text, spans = _respell(*windows[rng.integers(len(windows))], rng)
            at = int(rng.integers(0, max(1, len(text) - STRIDE)))
            part = _codes(text)[at:at + WINDOW]
            codes[:len(part), r] = part
            gold[:len(part), r] = _labels(spans, len(text))[at:at + WINDOW]
        # A window may begin inside a span.
        cut = (gold[0] > 0) & (gold[0] % 2 == 0)
        gold[0, cut] -= 1
        ahead, back = [], []
        both = np.concatenate([_lstm(w["fx"], w["fh"], codes, ahead),
                               _lstm(w["bx"], w["bh"], codes[::-1], back)[::-1]], axis=2)
        d_scores, d_moves = _chain_gradient(both @ w["out"] + w["bias"], w["moves"], gold)
        up = d_scores @ w["out"].T
        g = {"out": both.reshape(-1, 2 * UNITS).T @ d_scores.reshape(-1, LABELS), "bias": d_scores.sum(axis=(0, 1)),
             "moves": d_moves}
        g["fx"], g["fh"] = _lstm_gradient(w["fh"], codes, ahead, up[:, :, :UNITS])
        g["bx"], g["bh"] = _lstm_gradient(w["bh"], codes[::-1], back, up[::-1, :, UNITS:])
        norm = float(np.sqrt(sum((x * x).sum() for x in g.values())))
        rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
        for k in w:   # Adam
            x = g[k] * min(1.0, 5 / (norm + 1e-9))
            mean[k] += 0.1 * (x - mean[k])
            square[k] += 0.01 * (x * x - square[k])
            w[k] -= (rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


# Numbers that are nobody's, each 9 standing for any digit: dates, times, amounts, versions, book numbers.
_HARMLESS = ("9999-99-99", "99/99/9999", "99.99.9999", "99:99:99", "9,999,999", "99.99", "9.9.9", "v9.99.9",
             "978-9-99-999999-9", "9999-9999", "#99999", "99999999", "9999", "9%", "$9.99", "(9999)")


def _redraw(value: str, rng: np.random.Generator) -> str:
    return "".join(str(rng.integers(10)) if c.isdigit() and c.isascii() else c for c in value)


def _respell(text: str, spans: list[tuple[int, int, int]], rng: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with other digits, spans in forms that no rule covers, and
    here and there a harmless number."""
    out, marked, at = [], [], 0

    def add(part: str) -> None:
        if part and not spans or len(part) > 8 and rng.random() < 0.3:
            cut = part.find(" ", int(rng.integers(len(part))))
            if cut >= 0:
                part = part[:cut] + " " + _redraw(_HARMLESS[rng.integers(len(_HARMLESS))], rng) + part[cut:]
        out.append(part)

    for start, kind, end in spans:
        if start < at:
            continue
        add(text[at:start])
        value, at = text[start:end], end
        if rng.random() < 0.5:
            if kind == 0:
                value = value.replace("@", " @ ") if rng.random() < 0.5 else value.replace(".", " dot ")
            elif kind == 1:
                value = value.replace(".", ("[.]", " . ", "(.)")[rng.integers(3)])
            elif kind == 2 and value.isdigit():
                value = ("-", " ", ".", "/")[rng.integers(4)].join(value[i:i + 4] for i in range(0, len(value), 4))
            elif kind == 3:
                value = re.sub(r"^\+[0-9]+[ .-]*", "", value)
                if rng.random() < 0.5:
                    value = re.sub(r"[ ()-]+", ("-", ".", " ")[rng.integers(3)], value).strip("-. ")
        if kind != 0:
            value = _redraw(value, rng)
        begin = sum(map(len, out))
        out.append(value)
        marked.append((begin, kind, begin + len(value)))
    add(text[at:])
    return "".join(out), marked


def _best_path(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """The labels of one stretch that fit its scores and each other best."""
    m = np.where(_ALLOWED, moves, -1e4).astype(np.float32)
    best, via = scores[0] + _FIRST, np.zeros(scores.shape, np.int8)
    for t in range(1, len(scores)):
        ways = best[:, None] + m
        via[t] = ways.argmax(axis=0)
        best = ways.max(axis=0) + scores[t]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax()
    for t in range(len(scores) - 1, 0, -1):
        path[t - 1] = via[t, path[t]]
    return path


def _tag(w: dict[str, np.ndarray], texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """Spans of each text, from overlapping windows joined to one path."""
    windows = []
    for text in texts:
        codes = _codes(text)
        n = max(1, -(-(len(codes) - STRIDE) // STRIDE))
        padded = np.full((n + 1) * STRIDE, _CODES - 1)
        padded[:len(codes)] = codes
        windows.append(np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::STRIDE])
    sizes = [len(x) for x in windows]
    every = np.concatenate(windows)
    scores = np.concatenate([_scores(w, every[i:i + 1024].T).transpose(1, 0, 2) for i in range(0, len(every), 1024)])
    out, at, edge = [], 0, (WINDOW - STRIDE) // 2
    for text, n in zip(texts, sizes):
        s = scores[at:at + n]
        at += n
        joined = np.concatenate([s[0, :edge], s[:, edge:edge + STRIDE].reshape(-1, LABELS), s[-1, edge + STRIDE:]])
        path = _best_path(joined[:len(text)], w["moves"])
        starts = np.flatnonzero(path % 2 == 1)
        spans = []
        for a in starts.tolist():
            b = a + 1
            while b < len(path) and path[b] == path[a] + 1:
                b += 1
            spans.append((a, int(path[a] - 1) // 2, b))
        out.append(spans)
    return out


def _plausible(kind: int, value: str) -> bool:
    """Whether a span that only the tagger found can be what it is said to be."""
    if kind == 0:
        return value.count("@") == 1 and re.search(r"\w\s*@\s*\w[\w-]*\s*(?:\.|\(?\[?dot\]?\)?)\s*\w", value) is not None
    if kind == 1:
        return _is_ip(value)
    if kind == 2:
        return _is_card(value)
    return 9 <= _digits(value) <= 15 and not value.isdigit()


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """The parts of a text within reach of a digit or at sign, long ones in
    pieces that overlap by twice the context."""
    start = end = -1
    for m in _MARK.finditer(text):
        at = m.start()
        if start >= 0 and (at - CONTEXT > end or end - start >= PIECE):
            yield start, min(end, len(text))
            start = max(at - CONTEXT, 0) if at - CONTEXT > end else end - 2 * CONTEXT
        elif start < 0:
            start = max(at - CONTEXT, 0)
        end = at + CONTEXT
    if start >= 0:
        yield start, min(end, len(text))


def _all_spans(texts: list[str | None], w: dict[str, np.ndarray] | None) -> list[list[dict]]:
    """Rule spans, and those of the tagger that touch none of them."""
    rules = [rule_spans(t) if t else [] for t in texts]
    added: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if w is not None:
        parts = [(r, a, b) for r, t in enumerate(texts) if t for a, b in _stretches(t)]
        for first in range(0, len(parts), 512):
            some = parts[first:first + 512]
            for (r, a, _), spans in zip(some, _tag(w, [texts[r][a:b] for r, a, b in some])):
                added[r] += [(a + s, k, a + e) for s, k, e in spans]
    out = []
    for text, kept, more in zip(texts, rules, added):
        taken = sorted((s, e) for s, _, e in kept)
        spans = [(s, k, e, "rule") for s, k, e in kept]
        last = 0
        # Overlapping pieces can report a span twice; the longer one stays.
        for s, k, e in sorted(more, key=lambda x: (x[0], -x[2])):
            i = bisect_left(taken, (e, 0))
            free = not any(x[1] > s for x in taken[max(0, i - len(KINDS)):i])
            if s >= last and free and _plausible(k, text[s:e]):
                spans.append((s, k, e, "tagger"))
                last = e
        out.append([{"start": s, "kind": KINDS[k], "end": e, "found_by": f} for s, k, e, f in sorted(spans)])
    return out


# --- on Spark ------------------------------------------------------------------------------------

_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32()), ("found_by", pa.string())]))


def _finder(w: dict[str, np.ndarray] | None):
    def find(texts: pa.Array) -> pa.Array:
        parts = []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            parts.append(pa.array(_all_spans(part.column("text").to_pylist(), w), _SPAN_TYPE))
        return pa.concat_arrays(parts) if parts else pa.array([], _SPAN_TYPE)

    return F.arrow_udf(find, SPANS)


def _snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each labelled span, and each stretch without one, with its surroundings."""
    for batch in (s for b in batches for s in text_slices(b)):
        found = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            if not text:
                continue
            spans = sorted((s["start"], KINDS.index(s["kind"]), s["end"]) for s in spans or [])
            places = [(k, s, e) for s, k, e in spans]
            if not spans:
                places = [(len(KINDS), a + CONTEXT, b - CONTEXT) for a, b in _stretches(text)]
            for kind, s, e in places:
                a, b = max(0, s - WINDOW), min(len(text), min(e, s + WINDOW) + WINDOW)
                inside = [f"{max(x, a) - a}:{k}:{min(y, b) - a}" for x, k, y in spans if x < b and y > a]
                found.append((kind, text[a:b], " ".join(inside)))
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[0] for x in found], pa.int32()), pa.array([x[1] for x in found], pa.string()),
             pa.array([x[2] for x in found], pa.string())], names=["kind", "text", "spans"])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((x["kind"], x["text"], x["spans"]) for b in batches for x in b.to_pylist())
    if any(k < len(KINDS) for k, _, _ in rows):
        windows = [(t, [tuple(map(int, s.split(":"))) for s in spans.split()]) for _, t, spans in rows]
        w = train_tagger(windows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(w)), pa.array([list(v.shape) for v in w.values()], pa.list_(pa.int32())),
             pa.array([v.astype("<f4").tobytes() for v in w.values()])], names=["name", "shape", "data"])


def learn_tagger(labelled: DataFrame, most: int = LEARN_WINDOWS) -> dict[str, np.ndarray] | None:
    """Train a tagger from ``text`` and labelled ``spans`` (``start, kind,
    end``, kinds of ``KINDS``).

    Training sees at most ``most`` different windows of each kind, and as many
    without a span, chosen by a hash of their text; it runs in one task.  Null
    and empty texts teach nothing.  Without a single span there is no tagger.
    """
    spans = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    rows = labelled.select(F.col("text").cast("string").alias("text"), spans.alias("spans")).mapInArrow(
        _snippets, "kind int, text string, spans string").distinct()
    order = Window.partitionBy("kind").orderBy(F.xxhash64("text", "spans"), "text")
    chosen = rows.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= most).drop("n")
    parts = chosen.coalesce(1).mapInArrow(_fit, "name string, shape array<int>, data binary").collect()
    return {p["name"]: np.frombuffer(bytes(p["data"]), "<f4").reshape(p["shape"]) for p in parts} or None


def find_personal_data(docs: DataFrame, tagger: dict[str, np.ndarray] | None = None, name: str = "personal_data") -> DataFrame:
    """Add column ``name``: the personal data in each whole ``text``.

    An array of ``(start, kind, end, found_by)`` in order of position, then of
    ``KINDS``; positions are code points, ends exclusive.  What rules find
    always stays (``found_by`` is ``rule``); rule spans of different kinds may
    overlap.  The tagger adds spans that touch none of these and whose value is
    possible for the kind.  All other columns and rows stay, repeated rows too;
    null and empty texts have no spans.  Very long texts are read in pieces.
    """
    return docs.withColumn(name, _finder(tagger)(F.col("text").cast("string")))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of all documents: how much of each kind the rules find, a
    digest of its positions, and all positions with those that the tagger adds.
    The tagger learns from what the rules find in the same documents."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    tagger = learn_tagger(find_personal_data(docs, name="spans"))
    found = find_personal_data(docs, tagger, "spans").drop("text")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    rules = F.filter("spans", lambda s: s["found_by"] == "rule")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(rules), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

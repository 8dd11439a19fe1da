"""The corpus operators written plainly over lists, to compare results with,
and rows to run both on."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, version long, id long, row string, "
          "word string, host string, block long, size long, other string")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return [w for w in SPACE.split(text or "") if w]


def prose(rng: random.Random, n: int, letters: str = "abcdefghij") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(n)]


def sample_texts() -> list[str | None]:
    """Made-up texts: ordinary ones, near and exact copies, shared passages,
    and odd ones."""
    rng = random.Random(5)
    texts: list[str | None] = []
    for _ in range(12):
        original = prose(rng, rng.randint(20, 200))
        texts.append(" ".join(original))
        for changes in (0, 1, 2, 4, 8):
            copy = list(original)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(["Other", "näh", "x"])
            texts.append((" " if changes % 2 else "\n").join(copy))
    passage = prose(rng, 70)
    for k in range(12):
        texts.append(" ".join(prose(rng, 10 * k) + passage[k:] + prose(rng, 30)))
    texts += [" ".join(["again"] * 300), " ".join(["again"] * 120), " ".join(passage * 3), " ".join(passage).upper()]
    # One very long text, and one very long word.
    texts += [" ".join(prose(rng, 30_000)), "z" * 50_000]
    odd = [None, "", " \t\n\x0b\x0c\r ", "one", "One", "one two three four", "one two three four five", " ", "\0 a\0b",
           "naïve café   日本語 の 文 🙂🙂 é", "12345 67890", "...", "a  b\n\n c \r\n d", "<s> </s> <|endoftext|> <unk>"]
    return texts + odd + odd


def sample_rows() -> list[tuple]:
    """The texts as documents, with every other column filled or null."""
    out = []
    for i, text in enumerate(sample_texts()):
        out.append((i * 3 % 401, text, "en" if i % 5 else None, f"s{i % 3}" if i % 4 else None, i if i % 6 else None,
                    i % 2 or None, 1, "row", "a", None, 0, 5, None))
    return out


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    w = words(lower(text or ""))
    return {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def near_duplicates(docs: list[tuple]) -> dict[int, tuple]:
    sets = {d: shingle_set(t) for d, t in docs}
    group = {d: d for d in sets}

    def find(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((find(a), find(b)))
                group[y] = x
    return {d: (len(sets[d]), find(d), find(d) == d) for d in ids}


def without_repeats(docs: list[tuple], window: int = 50) -> dict[int, tuple]:
    first: dict[tuple, int] = {}
    split = {d: words(t) for d, t in docs}
    for d, w in split.items():
        for i in range(len(w) - window + 1):
            key = tuple(w[i:i + window])
            first[key] = min(d, first.get(key, d))
    out = {}
    for d, w in split.items():
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < d:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out[d] = len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def contained(docs: list[tuple], items: list[tuple]) -> set[tuple]:
    """Document, item, item shingles, shared shingles."""
    split = {d: words((t or "").lower()) for d, t in docs}
    found = set()
    for item, text in items:
        w = words((text or "").lower())
        if not w:
            continue
        n = min(5, len(w))
        wanted = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)}
        for d, dw in split.items():
            shared = len(wanted & {tuple(dw[i:i + n]) for i in range(len(dw) - n + 1)})
            if 100 * shared >= 75 * len(wanted):
                found.add((d, item, len(wanted), shared))
    return found


def quality(docs: list[tuple]) -> dict[int, tuple]:
    """Measures of single texts and whether they fail on their own."""
    out = {}
    for d, text in docs:
        w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
        runs = defaultdict(list)
        for i in range(len(w) - 2):
            runs[tuple(w[i:i + 3])].append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(3)}
        out[d] = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
                  len(repeated), len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    return out


ASSIGN = (r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
          r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(docs: list[tuple]) -> dict[int, tuple]:
    out = {}
    for d, text in docs:
        spans = []
        for rank, (kind, pattern, group, least) in enumerate((
                ("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))):
            spans += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        said = ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(spans))
        count = Counter(k for *_, k in spans)
        out[d] = count["assign"], count["access"], count["hex"], hashlib.sha256(said.encode()).hexdigest()
    return out


def base_scores(docs: list[tuple], parts: int = 7) -> dict[int, tuple]:
    tokens = {d: [*words(lower(t or "")), "\n"] for d, t in docs}
    held_out = {d: zlib.crc32(str(d).encode()) % parts == 2 for d in tokens}
    seen = Counter(w for d, x in tokens.items() if not held_out[d] for w in x)
    n, v = seen.total(), len(seen)
    return {d: (held_out[d], len(x), sum(seen[w] > 0 for w in x), n,
                sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in x)) for d, x in tokens.items()}

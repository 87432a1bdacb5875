"""Secrets found by the format of known ones.

Known credentials are the strings that follow a keyword or carry a known
prefix. Their symbols (digits, ranges of letters, punctuation) form a prefix
tree; states whose counts could come from one distribution are merged, which
turns the tree into a probabilistic automaton of the formats. It then scores
every other string of the corpus, wherever it stands.

A format such as "letters and digits" also fits names in program code. So a
string must be likelier as a credential, whose characters are drawn at random
within their classes, than as ordinary text, whose letters follow each other as
they do in the corpus and in Python's manual.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from math import log, sqrt
from pydoc_data.topics import topics
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.llm.words import utf8

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST = 12  # characters of a credential that is learned from or found by its format
LONGEST = 200  # characters that the automaton learns from
# The characters that ASSIGN takes; a full stop at an end is the sentence's.
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{{{SHORTEST - 2},}}[A-Za-z0-9+/_=-]")
PART = re.compile(rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
KINDS = ("assign", "access", "hex", "format")

SAMPLE = 2000  # known credentials that the automaton learns from
FEWEST = 20  # with fewer, nothing is learned
SURE = 0.05  # chance of keeping two states apart that are one
ENOUGH = 8  # a state seen less often has no say of its own

ODDS = 10.0  # log odds of a credential against ordinary text from which a string counts as one
SWITCH = 0.1  # chance that a letter of ordinary text has another case than the one before it


class Automaton(NamedTuple):
    """Formats of credentials, and ordinary text to compare with."""

    steps: list[dict[str, tuple[int, float]]]  # next state and log probability of each symbol
    final: list[float]  # log probability of ending in a state
    least: float  # mean log probability that nearly all known credentials reach
    ordinary: np.ndarray  # log probability of a character after another one


# Letters (in either case), digits and signs of credentials as 1 to 42, all else as 0.
_PAIRED = np.zeros(256, np.int64)
for _k, _c in enumerate(b"abcdefghijklmnopqrstuvwxyz0123456789+/_.=-", 1):
    _PAIRED[[_c, ord(chr(_c).upper())]] = _k
_SIZES = {"0": 10, "a": 6, "g": 20, "A": 6, "G": 20}


def _pairs(data: np.ndarray) -> np.ndarray:
    codes = _PAIRED[data]
    return np.bincount(codes[:-1] * 43 + codes[1:], minlength=43 * 43)


@cache
def _manual() -> np.ndarray:
    return _pairs(np.frombuffer(" ".join(topics.values()).encode("ascii", "replace"), np.uint8))


def character_pairs(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each character follows each other one in all texts (43 x 43 counts)."""

    def count(batches):
        total = np.zeros(43 * 43, np.int64)
        for batch in batches:
            data, bounds = utf8(batch.column(0))
            data = data[bounds[0] : bounds[-1]]
            for start in range(0, len(data), 1 << 20):
                total += _pairs(data[start : start + (1 << 20) + 1]) if start + 1 < len(data) else 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(43 * 43)), pa.array(total)], ["pair", "times"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "pair long, times long")
    found = np.zeros(43 * 43, np.int64)
    for row in rows.groupBy("pair").agg(F.sum("times").alias("times")).collect():  # 1,849 rows
        found[row["pair"]] = row["times"]
    return found


def symbols(text: str) -> str:
    """Each character's class: digit, a-f, g-z, A-F, G-Z, or itself."""
    return text.translate(_CLASSES)


_CLASSES = {
    **{ord(c): "0" for c in "0123456789"},
    **{c: "a" if c < ord("g") else "g" for c in range(ord("a"), ord("z") + 1)},
    **{c: "A" if c < ord("G") else "G" for c in range(ord("A"), ord("Z") + 1)},
}


def learn_formats(examples: list[str], pairs: np.ndarray | None = None) -> Automaton | None:
    """Merge the prefix tree of ``examples`` into a probabilistic automaton.

    ``pairs`` are the corpus's ``character_pairs``; without them, ordinary text is
    known from Python's manual alone. With too few examples there is no automaton.
    """
    if len(examples) < FEWEST:
        return None
    moves: list[dict[str, int]] = [{}]
    seen, ends = [0], [0]
    for word in map(symbols, examples):
        state = 0
        seen[0] += 1
        for c in word:
            if c not in moves[state]:
                moves[state][c] = len(moves)
                moves.append({})
                seen.append(0)
                ends.append(0)
            state = moves[state][c]
            seen[state] += 1
        ends[state] += 1

    def differ(a: int, n: int, b: int, m: int) -> bool:
        return abs(a / n - b / m) > sqrt(0.5 * log(2 / SURE)) * (1 / sqrt(n) + 1 / sqrt(m))

    def alike(x: int, y: int) -> bool:
        stack = [(x, y)]
        while stack:
            x, y = stack.pop()
            if seen[x] < ENOUGH or seen[y] < ENOUGH:
                continue
            if differ(ends[x], seen[x], ends[y], seen[y]):
                return False
            for c in moves[x].keys() | moves[y].keys():
                u, v = moves[x].get(c), moves[y].get(c)
                if differ(seen[u] if u is not None else 0, seen[x], seen[v] if v is not None else 0, seen[y]):
                    return False
                if u is not None and v is not None:
                    stack.append((u, v))
        return True

    def fold(x: int, y: int) -> None:
        """Add the tree below ``y`` to the automaton at ``x``."""
        stack = [(x, y)]
        while stack:
            x, y = stack.pop()
            seen[x] += seen[y]
            ends[x] += ends[y]
            for c, v in moves[y].items():
                if c in moves[x]:
                    stack.append((moves[x][c], v))
                else:
                    moves[x][c] = v

    kept, border = [0], [(0, c) for c in sorted(moves[0])]
    while border:
        border.sort(key=lambda e: -seen[moves[e[0]][e[1]]])
        parent, c = border.pop(0)
        state = moves[parent][c]
        if state in kept:
            continue
        same = next((k for k in kept if alike(k, state)), None)
        if same is None:
            kept.append(state)
        else:
            moves[parent][c] = same
            fold(same, state)
        border = [(k, c) for k in kept for c in sorted(moves[k]) if moves[k][c] not in kept]

    number = {k: n for n, k in enumerate(kept)}
    steps = [{c: (number[moves[k][c]], 0.0) for c in moves[k]} for k in kept]
    # Probabilities are counted anew by running the examples through the automaton.
    counts: list[dict[str, int]] = [{} for _ in kept]
    stops = [0] * len(kept)
    for word in map(symbols, examples):
        state = 0
        for c in word:
            counts[state][c] = counts[state].get(c, 0) + 1
            state = steps[state][c][0]
        stops[state] += 1
    for k in range(len(kept)):
        total = sum(counts[k].values()) + stops[k] + 1
        steps[k] = {c: (n, log((counts[k].get(c, 0) + 0.01) / total)) for c, (n, _) in steps[k].items()}
    final = [log((stops[k] + 0.01) / (sum(counts[k].values()) + stops[k] + 1)) for k in range(len(kept))]
    # The manual and the corpus have an equal say.
    both = sum(x / max(1, x.sum()) for x in (_manual(), _manual() if pairs is None else pairs)).reshape(43, 43) + 1e-6
    ordinary = np.log(both / both.sum(1, keepdims=True))
    scores = sorted(format_score(Automaton(steps, final, 0.0, ordinary), x) for x in examples)
    return Automaton(steps, final, scores[len(scores) // 50], ordinary)


def format_score(automaton: Automaton, text: str) -> float:
    """Mean log probability of a string's symbols; minus infinity if it has no path."""
    steps, final = automaton[:2]
    state, total = 0, 0.0
    word = symbols(text)
    for c in word:
        if c not in steps[state]:
            return float("-inf")
        state, chance = steps[state][c]
        total += chance
    return (total + final[state]) / (len(word) + 1)


def credential_odds(automaton: Automaton, text: str) -> float:
    """Log odds of a string as a credential against ordinary text."""
    word = symbols(text)
    codes = _PAIRED[np.frombuffer(b" " + text.encode(), np.uint8)]
    letters = [c.isupper() for c in text if c.isalpha()]
    switches = sum(a != b for a, b in zip(letters, letters[1:]))
    ordinary = automaton.ordinary[codes[:-1], codes[1:]].sum() + switches * log(SWITCH) + (len(letters) - switches) * log(1 - SWITCH)
    return format_score(automaton, text) * (len(word) + 1) - sum(log(_SIZES.get(c, 1)) for c in word) - ordinary


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of the secrets that keywords and prefixes show."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def known_credentials(docs: DataFrame, text_col: str = "text") -> list[str]:
    """At most SAMPLE distinct values of SHORTEST characters or more that stand after
    a keyword or a known prefix (of longer ones, the first LONGEST), drawn evenly from
    all documents by hash."""

    def values(batches):
        for batch in batches:
            found = set()
            for text in batch.column(0).to_pylist():
                found.update(m[2].strip(".")[:LONGEST] for m in ASSIGN.finditer(text or ""))
                found.update(x[:LONGEST] for x in (ACCESS.findall(text or "") if "AKIA" in (text or "") else ()))
            found = sorted(x for x in found if len(x) >= SHORTEST)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(values, "value string").distinct()
    return [r["value"] for r in rows.orderBy(F.xxhash64("value"), "value").limit(SAMPLE).collect()]


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_scan(text: Column, automaton: Automaton | None) -> Column:
    """A struct of a text's secrets.

    n_assign, n_access and n_hex count those shown by keywords and prefixes;
    base_sha256 is the hash of their list; spans lists all as kind:start:end in
    characters, the automaton's own as ``format``. A null text is empty.
    """
    kind = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"

    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        likely = _judge(automaton)
        for batch in texts:
            rows = []
            for text in batch.to_pylist():
                base = base_spans(text or "")
                more = list(_by_format(text or "", base, likely)) if likely else []
                counts = np.bincount([k for _, k, _ in base], minlength=3).tolist()
                rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(sorted(base + more))))
            types = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], [c.split()[0] for c in kind.split(", ")])

    return F.arrow_udf(scan, kind)(text.cast("string"))


def mask_secrets(text: Column, automaton: Automaton | None, mask: str = "<secret>") -> Column:
    """The text with each secret value replaced; keywords stay. Null stays null."""

    def clean(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        likely = _judge(automaton)
        for batch in texts:
            yield pa.array([None if t is None else _masked(t, likely, mask) for t in batch.to_pylist()], pa.string())

    return F.arrow_udf(clean, "string")(text.cast("string"))


def _masked(text: str, likely: Callable[[str], bool] | None, mask: str) -> str:
    base = base_spans(text)
    found = [(m.start(2), m.end(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(start, end) for start, kind, end in base if kind]
    found += [(start, end) for start, _, end in _by_format(text, base, likely)] if likely else []
    parts, at = [], 0
    for start, end in sorted(found):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _by_format(text: str, base: list[tuple[int, int, int]], likely: Callable[[str], bool]) -> Iterator[tuple[int, int, int]]:
    def fits(start: int, end: int) -> bool:
        return likely(text[start:end]) and not any(s < end and start < e for s, _, e in base)

    for m in CANDIDATE.finditer(text):
        if fits(m.start(), m.end()):
            yield m.start(), 3, m.end()
        elif "." in m[0]:  # a secret may have other text beyond a full stop
            for part in PART.finditer(text, m.start(), m.end()):
                if fits(part.start(), part.end()):
                    yield part.start(), 3, part.end()


def _judge(automaton: Automaton | None) -> Callable[[str], bool] | None:
    """Whether a string is a credential; a task remembers its strings of common length."""
    if automaton is None:
        return None
    judge = lambda value: format_score(automaton, value) >= automaton.least and credential_odds(automaton, value) >= ODDS
    known = lru_cache(1 << 17)(judge)
    return lambda value: known(value) if len(value) <= LONGEST else judge(value)

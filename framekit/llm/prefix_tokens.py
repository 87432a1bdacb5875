"""Exact token counts at every prefix of a text.

Byte-pair encoding has a property that makes this a dynamic programme: the
encoding of a prefix is the encoding of a shorter prefix plus one last token,
and that token is the only one whose pair with the token before it stays apart.
So one pass over a word gives the count at each of its prefixes, and words
(stretches that the encoder never merges across) add up. The result answers
"how many tokens has the first n characters?" and "how much text fits into a
budget?" without encoding anything again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from framekit.llm.bpe import PATTERN, ByteEncoder

KEPT_WORDS = 300_000  # words whose counts a task remembers
KEPT_PREFIXES = 600_000  # beginnings of words that it remembers
SHORT = 24  # bytes of the longest of these

State = tuple[int, bytes, bytes]  # tokens of a prefix, the last one, and the change of the count at each byte


class PrefixCounter:
    """Token counts of all prefixes under one byte-level BPE file."""

    def __init__(self, tokenizer: str):
        self.encoder = ByteEncoder(tokenizer)
        self.ranks, special = self.encoder.ranks, self.encoder.special
        self.reach: dict[bytes, int] = {}  # length of the longest token with these last three bytes
        for token in self.ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 0))
        self.encode = self.encoder.fast._encode_single_piece
        self.words = regex.compile(PATTERN)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.apart = lru_cache(1 << 18)(self._apart)
        self.word = lru_cache(KEPT_WORDS)(self._word)
        self.known: dict[bytes, State] = {b"": (0, b"", b"")}

    def _apart(self, left: bytes, right: bytes) -> bool:
        """Does the encoder keep these two tokens, side by side, as they are?"""
        tokens = self.encode(left + right)
        return tokens == ([self.ranks[left], self.ranks[right]] if left else [self.ranks[right]])

    def _prefixes(self, data: bytes) -> State:
        """The state of ``data``, worked out from its longest known prefix on."""
        ranks, apart, known, size = self.ranks, self.apart, self.known, len(data)
        if len(known) > KEPT_PREFIXES:
            known.clear()
            known[b""] = 0, b"", b""
        end = min(size, SHORT)
        while data[:end] not in known:
            end -= 1
        state = known[data[:end]]
        longer: dict[int, tuple[int, bytes]] = {}  # counts and last tokens of prefixes too long to keep
        steps = bytearray(state[2])
        for end in range(end + 1, size + 1):
            for start in range(max(0, end - self.reach.get(data[max(0, end - 3) : end], 3)), end):
                token = data[start:end]
                if token in ranks:
                    before = longer[start] if start > SHORT else known[data[:start]]
                    if apart(before[1], token):
                        break
            steps.append((before[0] + 1 - state[0]) & 255)
            if end <= SHORT:
                state = known[data[:end]] = before[0] + 1, token, bytes(steps)
            else:
                state = longer[end] = before[0] + 1, token
        return state[0], state[1], bytes(steps)

    def _word(self, word: str) -> tuple[bytes, int, bool]:
        """Changes of the count at each character of a word, their sum, and
        whether the word is white space."""
        data = word.encode()
        total, _, steps = self._prefixes(data)
        if len(data) > len(word):
            whole, change = bytearray(), 0
            for step, after in zip(steps, data[1:] + b" "):
                change += step
                if after & 0xC0 != 0x80:  # the last byte of a character
                    whole.append(change & 255)
                    change = 0
            steps = bytes(whole)
        if word in ("'ll", "'re", "'ve"):  # no contraction yet at its second letter
            steps = bytes([1, 1, 255])
        return steps, total, word.isspace()

    def _plain(self, text: str) -> bytes:
        words = self.words.findall(text)
        found = list(map(self.word, words))
        parts = [x[0] for x in found]

        def add(word: int, place: int, change: int) -> None:
            steps = bytearray(parts[word])
            steps[place] = (steps[place] + change) & 255
            parts[word] = bytes(steps)

        for k in [k for k, x in enumerate(found[:-1], 1) if x[2] and words[k][0].isspace()]:
            # A text that ends at this word's first character has all the white space as one word.
            change = self.word(words[k - 1] + words[k][0])[1] - found[k - 1][1] - self.word(words[k][0])[1]
            add(k, 0, change)
            if len(words[k]) > 1:
                add(k, 1, -change)
            elif k + 1 < len(words):
                add(k + 1, 0, -change)
        return b"".join(parts)

    def changes(self, text: str) -> bytes:
        """One signed byte for each character: the change of the count there."""
        if not self.special or not self.special.search(text):
            return self._plain(text)
        parts, start = [], 0
        for match in self.special.finditer(text):
            before = text[start : match.start()]
            parts.append(self._plain(before))
            # Until it is complete, a special token is text like any other.
            tail = "".join(self.words.findall(before)[-2:])
            counts = [len(self.encoder.encode(tail + match[0][:k])) for k in range(len(match[0]))]
            parts.append(np.diff([*counts, counts[0] + 1]).astype(np.int8).tobytes())
            start = match.end()
        return b"".join([*parts, self._plain(text[start:])])


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> PrefixCounter:
    """One counter for each Python worker, so that later tasks know its words."""
    return PrefixCounter(tokenizer)


def prefix_counts(text: Column, tokenizer: str) -> Column:
    """A struct of total (tokens of the whole text) and changes (one signed byte
    for each character: how the count changes there).

    ``tokenizer`` is a byte-level BPE file that every executor can read. Special
    tokens inside a text count as one, as the tokenizers library has them. A
    null or empty text has no tokens.
    """

    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(tokenizer)
        for batch in texts:
            changes = [counter.changes(x or "") for x in batch.to_pylist()]
            totals = [int(np.frombuffer(x, np.int8).sum(dtype=np.int64)) for x in changes]
            yield pa.StructArray.from_arrays([pa.array(totals, pa.int64()), pa.array(changes, pa.binary())], ["total", "changes"])

    return F.arrow_udf(count, "total long, changes binary")(text.cast("string"))


def tokens_before(changes: Column, characters: Column) -> Column:
    """Exact tokens of the text's first ``characters`` characters."""

    def look(changes: pa.Array, characters: pa.Array) -> pa.Array:
        pairs = zip(changes.to_pylist(), characters.to_pylist())
        return pa.array([None if c is None or n is None else int(np.frombuffer(c, np.int8)[: max(n, 0)].sum(dtype=np.int64)) for c, n in pairs], pa.int64())

    return F.arrow_udf(look, "long")(changes, characters)


def longest_within(changes: Column, budget: Column) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    def look(changes: pa.Array, budget: pa.Array) -> pa.Array:
        out = []
        for c, most in zip(changes.to_pylist(), budget.to_pylist()):
            if c is None or most is None:
                out.append(None)
                continue
            fits = np.flatnonzero(np.cumsum(np.frombuffer(c, np.int8), dtype=np.int64) <= most)
            out.append(int(fits[-1]) + 1 if len(fits) else 0)
        return pa.array(out, pa.int64())

    return F.arrow_udf(look, "long")(changes, budget)

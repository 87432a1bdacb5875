"""Words of whole text batches, hashed with numpy.

A batch is one Arrow string array. Its words are found in the array's own
UTF-8 buffer, so the cost is a few array passes per byte and no Python object
per word. Memory is bounded by working through the batch in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# White space (space, \t \n \v \f \r) as 0. The character NUL belongs to words;
# it is 255, which no text in UTF-8 has.
CASED = np.arange(256, dtype=np.uint8)
CASED[0] = 255
CASED[[32, 9, 10, 11, 12, 13]] = 0

# The same, with ASCII letters in lower case.
SPACED = CASED.copy()
SPACED[65:91] += 32

# The same, with every ASCII character but letters and digits as 0.
ALNUM = SPACED.copy()
ALNUM[:48] = 0
ALNUM[58:65] = 0
ALNUM[91:97] = 0
ALNUM[123:128] = 0

_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class Words(NamedTuple):
    """Words of a slice of documents, in text order."""

    first: int  # number of the slice's first document in its batch
    docs: int  # documents in the slice
    doc: np.ndarray  # document number of each word, from 0 in the slice
    hash: np.ndarray  # uint64 hash of the normalised word
    start: np.ndarray  # first byte of each word in ``data``
    end: np.ndarray  # byte after each word
    data: np.ndarray  # the slice's text bytes, as they are
    offsets: np.ndarray  # bounds of each document in ``data``


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text bytes and document bounds of a string array; a null is empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds.astype(np.int64)


def batch_words(texts: pa.Array, normal: np.ndarray = SPACED) -> Iterator[Words]:
    """Words of each text, in slices of whole documents of about SLICE_BYTES."""
    if not len(texts):
        return
    data, bounds = utf8(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield _words(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], first, normal)
        first = last


def _words(data: np.ndarray, bounds: np.ndarray, first: int, normal: np.ndarray) -> Words:
    plain = normal[data]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = plain != 0
    # A word ends where its document does.
    edge = np.diff(inside)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    cuts = np.unique(bounds[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    doc = np.searchsorted(bounds, start, "right") - 1
    if not len(start):
        return Words(first, len(bounds) - 1, doc, np.zeros(0, np.uint64), start, end, data, bounds)
    length = end - start
    powers = np.full(int(length.max()), _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    ends = np.cumsum(length)
    inner = np.arange(ends[-1]) - np.repeat(ends - length, length)
    values = _BYTE[plain[inside[1:-1] == 1]] * powers[inner]
    hashes = mix(np.add.reduceat(values, ends - length) + length.astype(np.uint64))
    return Words(first, len(bounds) - 1, doc, hashes, start, end, data, bounds)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` values (one fewer result per extra value)."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + values[k : k + n]
    return mix(total)


def shingle_sets(words: Words, width: int = 5) -> Iterator[tuple[int, np.ndarray]]:
    """Number in the batch and sorted distinct shingle hashes of each document.

    A document with fewer than ``width`` words has its whole sequence as its
    one shingle; one without words has none.
    """
    hashes = window_hashes(words.hash, width)
    bounds = np.searchsorted(words.doc, np.arange(words.docs + 1))
    for k in range(words.docs):
        a, b = bounds[k], bounds[k + 1]
        if b - a >= width:
            found = np.sort(hashes[a : b - width + 1])
            yield words.first + k, found[np.concatenate([[True], found[1:] != found[:-1]])]
        else:
            yield words.first + k, window_hashes(words.hash[a:b], b - a) if b > a else hashes[:0]

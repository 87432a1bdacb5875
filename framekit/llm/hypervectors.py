"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters is
the product of their vectors, each rolled by its place in the run; a text is
the sum of its runs; a language is the sum of its texts. Unrelated vectors of
this size are nearly at right angles, so the cosine between a text and a
language tells how much their letter runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 1024  # numbers in a vector
LETTERS = 512  # letter vectors; rare scripts share some
BLOCK = 100_000  # characters that are bundled together
UNKNOWN = "und"


@cache
def _letter_vectors() -> tuple[np.ndarray, ...]:
    first = np.random.default_rng(9).integers(0, 2, (LETTERS, SIZE), dtype=np.int8) * 2 - 1
    return tuple(np.roll(first, shift, 1) for shift in (2, 1, 0))


@cache
def _letter_numbers() -> np.ndarray:
    """Number of the vector of each character; 0 for what isn't a letter."""
    codes = range(0x32400)
    return np.array([1 + c % (LETTERS - 1) if chr(c).isalpha() else 0 for c in codes], np.int64)


def bundle(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts in turn: their vectors of length 1 (zeros for a text
    without letters), and whether each has a letter."""
    numbers = _letter_numbers()
    block, size = [], 0
    for k, text in enumerate(texts):
        codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        letters = numbers[np.minimum(codes, len(numbers) - 1)]
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] > 0) | (letters[:-1] > 0)  # one gap between words
        block.append(np.concatenate([[0], letters[keep], [0]]))
        size += len(letters)
        if size >= BLOCK or k == len(texts) - 1:
            yield _bundle(block)
            block, size = [], 0


def _bundle(block: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    runs = [(x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:] for x in block]
    runs = [r[x[1:-1] > 0] for r, x in zip(runs, block)]
    kinds, place = np.unique(np.concatenate(runs), return_inverse=True)
    owner = np.repeat(np.arange(len(block)), [len(r) for r in runs])
    out = np.zeros((len(block), SIZE), np.float32)
    a, b, c = _letter_vectors()
    for start in range(0, len(kinds), 4096):
        part = kinds[start : start + 4096]
        vectors = a[part // LETTERS**2] * b[part // LETTERS % LETTERS] * c[part % LETTERS]
        mine = (place >= start) & (place < start + len(part))
        counts = np.bincount(owner[mine] * len(part) + place[mine] - start, minlength=len(block) * len(part))
        out += counts.reshape(len(block), -1).astype(np.float32) @ vectors.astype(np.float32)
    length = np.sqrt((out**2).sum(1, keepdims=True))
    return out / np.maximum(length, 1e-9), np.array([len(r) > 0 for r in runs])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Prototype vector of each language, from every labelled text.

    Each task sums its texts' vectors, so a language's size doesn't matter.
    Rows without a label or a letter teach nothing.
    """

    def add(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, at = batch.column(1).to_pylist(), 0
            for vectors, _ in bundle(batch.column(0).to_pylist()):
                mine = np.array(langs[at : at + len(vectors)])
                at += len(vectors)
                for lang in set(mine.tolist()):
                    sums[lang] = sums.get(lang, 0) + vectors[mine == lang].sum(0, dtype=np.float64)
        places = pa.array(np.tile(np.arange(SIZE), len(sums)))
        names = pa.array(np.repeat(list(sums), SIZE).tolist(), pa.string())
        yield pa.RecordBatch.from_arrays([names, places, pa.array(np.concatenate([*sums.values(), np.zeros(0)]))], ["lang", "place", "value"])

    rows = labelled.select(F.col(text_col).cast("string"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    sums = rows.mapInArrow(add, "lang string, place long, value double").groupBy("lang", "place").agg(F.sum("value").alias("value"))
    out = {}
    for row in sums.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("values")).orderBy("lang").collect():
        vector = np.array([v["value"] for v in row["values"]])
        if vector.any():
            out[row["lang"]] = vector / np.sqrt((vector**2).sum())
    return out


def language_of(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of lang (the nearest prototype's; ties to the first in order of
    name) and score, the cosine with it, 0 where negative.

    A text that is null or has no letter, and any text where nothing was
    learned, is ``und`` with score 0.
    """
    names = sorted(prototypes)
    matrix = np.array([prototypes[x] for x in names], np.float32).reshape(-1, SIZE)

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            langs, scores = [], []
            for vectors, lettered in bundle(batch.to_pylist()):
                if not names:
                    lettered[:] = False
                near = vectors @ matrix.T if names else np.zeros((len(vectors), 1))
                best = near.argmax(1)
                langs += [names[k] if ok else UNKNOWN for k, ok in zip(best, lettered)]
                scores += np.where(lettered, np.clip(near[np.arange(len(best)), best], 0, 1), 0).tolist()
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Not to be run again for each place in a plan that uses it.
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()(text.cast("string"))

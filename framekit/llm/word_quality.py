"""Quality scores from random-indexing word vectors and a small network.

Every word has a fixed random index vector with a few entries of +1 and -1. A
word's vector is the sum of the index vectors of its neighbours in the whole
corpus, so words used alike have similar vectors. A document is the mean of its
words' vectors, and a network of two layers turns it into a score. A temperature,
fitted on rows that the network didn't learn from, makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.llm.words import batch_words

SIZE = 32  # numbers in a word vector
BUCKETS = 1 << 15  # word vectors; words share them by hash, however many there are
ENTRIES = 2  # entries of an index vector that aren't 0
REACH = 2  # neighbours on each side
BLOCK = 1024  # word vectors that are summed up together
HIDDEN = 16
MOST_LABELLED = 20_000  # labelled documents that the network learns from, at most
TURNS = 600

# Characters of words (letters, digits and all beyond ASCII), and of signs.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[[k for k in range(128) if not chr(k).isalnum()]] = 0
SIGNS = np.where((LETTERS == 0) & (np.arange(256) > 32) & (np.arange(256) < 127), np.arange(256), 0).astype(np.uint8)


class Network(NamedTuple):
    """All that a score needs."""

    words: np.ndarray  # a vector of length 1 for each bucket
    shift: np.ndarray  # mean and spread of the documents' vectors
    scale: np.ndarray
    first: np.ndarray
    first_bias: np.ndarray
    second: np.ndarray
    second_bias: float
    temperature: float


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First document, number of documents, document and bucket of each word, by slices."""
    for letters, signs in zip(batch_words(texts, LETTERS), batch_words(texts, SIGNS)):
        order = np.argsort(np.concatenate([letters.start, signs.start]), kind="stable")
        doc = np.concatenate([letters.doc, signs.doc])[order]
        bucket = np.concatenate([letters.hash, signs.hash])[order] % np.uint64(BUCKETS)
        yield letters.first, letters.docs, doc, bucket.astype(np.int64)


def learn_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """A vector of length 1 for each bucket, from all words of all texts.

    Each task adds up whole numbers for its texts, so the result doesn't depend on
    how they are dealt out; the sums have one size for every corpus.
    """
    rng = np.random.default_rng(12)
    places = np.stack([rng.permutation(SIZE)[:ENTRIES] for _ in range(BUCKETS)])
    signs = rng.choice([-1.0, 1.0], (BUCKETS, ENTRIES))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for _, _, doc, bucket in _words(batch.column(0)):
                for d in range(1, min(REACH, len(doc) - 1) + 1):
                    near = doc[d:] == doc[:-d]
                    left, right = bucket[:-d][near], bucket[d:][near]
                    for k in range(ENTRIES):
                        at = np.concatenate([left * SIZE + places[right, k], right * SIZE + places[left, k]])
                        total += np.bincount(at, np.concatenate([signs[right, k], signs[left, k]]), BUCKETS * SIZE)
        parts = total.astype(np.int64).reshape(-1, BLOCK * SIZE)
        used = np.flatnonzero(parts.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([_narrow(parts[k]) for k in used], pa.binary())], ["block", "sums"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[block] = sums.get(block, np.int64(0)) + np.frombuffer(part, np.int32 if len(part) == BLOCK * SIZE * 4 else np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.int64()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["block", "sums"])

    blocks = docs.select(F.col(text_col).cast("string")).mapInArrow(add, "block long, sums binary")
    vectors = np.zeros((BUCKETS // BLOCK, BLOCK * SIZE))
    for row in blocks.repartition("block").mapInArrow(merge, "block long, sums binary").collect():  # one size for every corpus
        vectors[row["block"]] = np.frombuffer(row["sums"], np.int64)
    vectors = vectors.reshape(BUCKETS, SIZE)
    vectors /= np.maximum(np.sqrt((vectors**2).sum(1, keepdims=True)), 1e-9)
    return vectors.astype(np.float32)


def _narrow(sums: np.ndarray) -> bytes:
    return sums.astype(np.int32 if np.abs(sums).max() < 2**31 else np.int64).tobytes()


def _pool(texts: pa.Array, words: np.ndarray) -> np.ndarray:
    """Mean vector of each text's words, and the mean cosine between neighbours,
    which tells repetition; zeros for a text without words."""
    out = np.zeros((len(texts), SIZE + 1))
    for first, docs, doc, bucket in _words(texts):
        if len(doc):
            starts = np.flatnonzero(np.diff(doc, prepend=-1))
            sizes = np.diff(starts, append=len(doc))
            vectors = words[bucket]
            alike = np.zeros(len(doc))
            alike[1:] = np.einsum("ij,ij->i", vectors[1:], vectors[:-1]) * (doc[1:] == doc[:-1])
            pooled = np.concatenate([np.add.reduceat(vectors, starts, dtype=np.float64), np.add.reduceat(alike, starts)[:, None]], 1)
            out[first + doc[starts]] = pooled / sizes[:, None]
    return out


def learn_quality(docs: DataFrame, labels: DataFrame, words: np.ndarray, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> Network:
    """The network that tells documents labelled 1 from those labelled 0.

    It learns from at most MOST_LABELLED labelled documents, chosen by a hash of
    their id, and keeps a fifth of them for the temperature. Labels that are null
    or have no document teach nothing. With one kind of label or none every text
    gets the share of label 1 (without labels, one half).
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = chosen.orderBy(F.xxhash64("id"), "id", "label").limit(MOST_LABELLED)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.tobytes() for v in _pool(batch.column("text"), words)]
            yield pa.RecordBatch.from_arrays([batch.column("order"), batch.column("label"), pa.array(vectors, pa.binary())], ["order", "label", "vector"])

    found = rows.select(F.xxhash64("id").alias("order"), "label", "text").mapInArrow(pool, "order long, label int, vector binary")
    found = found.orderBy("order", "label", "vector").limit(MOST_LABELLED).collect()
    x = np.array([np.frombuffer(r["vector"]) for r in found]).reshape(-1, SIZE + 1)
    return train(x, np.array([r["label"] for r in found], float), words)


def train(x: np.ndarray, y: np.ndarray, words: np.ndarray) -> Network:
    """Fit the network to document vectors and their labels, always in the same way."""
    if len(set(y.tolist())) < 2:
        share = (y.sum() + 0.5) / (len(y) + 1)
        flat = np.zeros((SIZE + 1, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN)
        return Network(words, np.zeros(SIZE + 1), np.ones(SIZE + 1), *flat, float(np.log(share / (1 - share))), 1.0)
    shift, scale = x.mean(0), x.std(0) + 1e-6
    x = np.clip((x - shift) / scale, -10, 10)
    tuning = np.arange(len(y)) % 5 == 4
    if len(set(y[tuning].tolist())) < 2 or len(set(y[~tuning].tolist())) < 2:
        tuning[:] = False
    rng = np.random.default_rng(13)
    layers = [rng.normal(0, SIZE**-0.5, (SIZE + 1, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    inputs, wanted = x[~tuning], y[~tuning]
    for turn in range(1, TURNS + 1):  # Adam on all rows at once
        hidden = np.tanh(inputs @ layers[0] + layers[1])
        error = (_chance(hidden @ layers[2] + layers[3]) - wanted) / len(wanted)
        back = np.outer(error, layers[2]) * (1 - hidden**2)
        slopes = [inputs.T @ back + 1e-4 * layers[0], back.sum(0), hidden.T @ error + 1e-4 * layers[2], error.sum(keepdims=True)]
        for w, g, m, s in zip(layers, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.001 * (g**2 - s)
            w -= 0.02 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.999**turn)) + 1e-8)
    temperature = 1.0
    if tuning.any():
        logits = np.tanh(x[tuning] @ layers[0] + layers[1]) @ layers[2] + layers[3]
        loss = lambda t: np.logaddexp(0, np.where(y[tuning] == 1, -logits, logits) / t).sum()
        temperature = float(min(np.geomspace(0.25, 8, 101), key=loss))
    return Network(words, shift, scale, *layers[:3], float(layers[3][0]), temperature)


def _chance(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def quality_of(text: Column, network: Network) -> Column:
    """Probability that a text would be labelled 1. Null texts are empty; they
    have a score too, that of a document whose words say nothing."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            x = np.clip((_pool(batch, network.words) - network.shift) / network.scale, -10, 10)
            logits = np.tanh(x @ network.first + network.first_bias) @ network.second + network.second_bias
            yield pa.array(_chance(logits / network.temperature))

    # Not to be run again for each place in a plan that uses it.
    return F.arrow_udf(score, "double").asNondeterministic()(text.cast("string"))

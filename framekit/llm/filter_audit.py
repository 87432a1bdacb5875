"""How corpus filters interact when they are applied one after another.

Which documents a filter removes depends on the filters before it, so there is
one answer for every order. But what is left depends only on the set of filters
applied so far. The sets form a lattice with one state for each subset and one
edge for each filter added to it. Spark counts the documents of each combination
of failed filters; from these few counts come the removals on every edge. Going
forward through the lattice gives the number of orders that reach a state, going
backward the number that leave it. Their product is the number of orders that
take an edge, which weighs its removals in a filter's Shapley value; the steps of
a single order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from framekit.llm.shared import cut_lineage
from framekit.llm.words import CASED, batch_words, mix

SYMBOLS = b"#$%&*|"


def orders_through(n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each subset of ``n`` filters: the orders of its members (ways to reach
    it) and of the others (ways to leave it)."""
    reach, leave = np.zeros(1 << n, np.int64), np.zeros(1 << n, np.int64)
    reach[0] = leave[-1] = 1
    for state in range(1 << n):
        for f in range(n):
            if not state >> f & 1:
                reach[state | 1 << f] += reach[state]
    for state in reversed(range(1 << n)):
        for f in range(n):
            if state >> f & 1:
                leave[state ^ 1 << f] += leave[state]
    return reach, leave


def left_in_states(counts: np.ndarray, n: int) -> np.ndarray:
    """Documents left after each subset of filters, from the counts of documents
    that fail exactly a subset (in the first axis)."""
    left = counts.copy()  # by the filters that have not been applied
    for f in range(n):
        for state in range(1 << n):
            if state >> f & 1:
                left[state] += left[state ^ 1 << f]
    return left[::-1]


def audit_filters(rows: DataFrame, filters: dict[str, Column], part: Column, losses: dict[str, Column], orders: Iterable[str] | None = None) -> DataFrame:
    """What every filter does at its step of every order.

    ``filters`` gives a letter's failure condition, ``losses`` conditions of rows
    whose removal is to be counted apart; a null condition does not hold. Orders
    are strings of the letters, by default all of them. Rows are counted by
    ``part``, where null is an empty string; repeated rows count each, and without
    rows there are no parts. The number of parts should be moderate: each gives a
    row for every order and step.

    Returns part, filter_order, step (from 1), kept, removed, redundant (rows that
    fail the filter but were gone before), unique_fails (rows that fail no other),
    one column for each of ``losses`` and shapley (removals over all orders).
    """
    letters, lost, n = list(filters), list(losses), len(filters)
    orders = list(orders) if orders is not None else ["".join(p) for p in permutations(letters)]
    failed = reduce(lambda a, b: a + b, [F.when(c, 1 << k).otherwise(0) for k, c in enumerate(filters.values())])
    sums = [F.sum(F.when(c, 1).otherwise(0)).alias(name) for name, c in losses.items()]
    states = rows.groupBy(F.coalesce(part.cast("string"), F.lit("")).alias("part"), failed.alias("failed")).agg(F.count("*").alias("rows"), *sums)

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << n, 1 + len(lost)), np.int64)
        counts[group["failed"]] = group[["rows", *lost]]
        left = left_in_states(counts, n)
        reach, leave = orders_through(n)
        fails = [int(counts[[s for s in range(1 << n) if s >> f & 1], 0].sum()) for f in range(n)]
        edges = {(s, f): left[s] - left[s | 1 << f] for s in range(1 << n) for f in range(n) if not s >> f & 1}
        shapley = [0] * n
        for (s, f), gone in edges.items():
            shapley[f] += int(reach[s] * leave[s | 1 << f] * gone[0])
        out = []
        for order in orders:
            state = 0
            for step, letter in enumerate(order, 1):
                f = letters.index(letter)
                gone = edges[state, f].tolist()
                state |= 1 << f
                out.append((group["part"].iloc[0], order, step, int(left[state, 0]), gone[0], fails[f] - gone[0], int(counts[1 << f, 0]), *gone[1:], shapley[f]))
        return pd.DataFrame(out, columns=names)

    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *lost, "shapley"]
    kinds = ["string", "string", "int", *["long"] * (len(names) - 3)]
    return states.groupBy("part").applyInPandas(walk, ", ".join(f"`{a}` {b}" for a, b in zip(names, kinds)))


FACTS = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols")


def _count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """FACTS of each text. Words are told apart by 64-bit hashes."""
    for batch in texts:
        out = np.zeros((len(FACTS), len(batch)), np.int64)
        for words in batch_words(batch, CASED):
            mine = slice(words.first, words.first + words.docs)
            out[0, mine] = np.bincount(words.doc, minlength=words.docs)
            _, kinds = np.unique(mix(words.hash + mix(words.doc.astype(np.uint64))), return_index=True)
            out[1, mine] = np.bincount(words.doc[kinds], minlength=words.docs)
            capital = (words.data >= 65) & (words.data <= 90)
            for k, found in enumerate([words.data & 0xC0 != 0x80, capital, np.isin(words.data, list(SYMBOLS))], 2):
                out[k, mine] = np.diff(np.searchsorted(np.flatnonzero(found), words.offsets))
        yield pa.StructArray.from_arrays([pa.array(c) for c in out], list(FACTS))


def text_facts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """What common filters ask about each text; a null text is empty.

    Returns doc_id, the columns of ``keep``, n_words, n_distinct (words), n_chars,
    n_capitals (A-Z), n_symbols (any of #$%&*|) and is_copy: whether a row with a
    smaller id has the same text. Rows without an id have no copies, and rows that
    share an id don't make each other one. The facts are written once, without the
    texts. Copies are found through the smallest id of each text, so a text that
    very many documents share is one row for each task.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counts = F.arrow_udf(_count, ", ".join(f"{name} long" for name in FACTS))(text)
    facts = docs.select(F.col(id_col).alias("doc_id"), *keep, counts.alias("__counts"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("__digest"))
    facts = facts.select("doc_id", *keep, "__counts.*", "__digest")
    facts = cut_lineage(facts)
    first = facts.groupBy("__digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("__first", F.lit(True))
    joined = facts.join(first, ["__digest", "doc_id"], "left")
    return joined.withColumn("is_copy", F.col("doc_id").isNotNull() & F.col("__first").isNull()).drop("__digest", "__first")

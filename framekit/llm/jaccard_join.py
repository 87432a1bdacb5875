"""Similarity self-join on word shingles by T-occurrence search.

Two documents link when the Jaccard similarity of their sets of distinct word
shingles reaches a threshold. A set of n shingles can only link to one that
shares at least T = threshold * n of them, so the partners of a document are
those that occur in at least T of its shingles' inverted lists. Each search
merges the short lists by counting, then looks the few survivors up in the long
lists by binary search (DivideSkip).

How the work is dealt out:

1. One pass over the texts keeps a short sketch of each set: its size, a
   128-bit fingerprint and its smallest hashes. Equal sets become one class.
2. Linked sets share most of their smallest hashes. Classes whose smallest
   hashes are mostly their own have no partner and leave here.
3. The rest are grouped by their smallest hash, in blocks of bounded size, and
   searched within each block.
4. For each of the KEYS smallest hashes, members of a group that are not yet
   in its largest component are searched against the whole group.

Two sets of similarity J share none of the KEYS smallest hashes of their union
with probability (1 - J) ** KEYS, below 1e-11 at 0.8. This and the chance that
64-bit hashes collide are the only ways in which a link can be missed or added.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framekit.llm.shared import components, cut_lineage, map_groups
from framekit.llm.words import batch_words, mix, shingle_sets

SKETCH = 48  # smallest hashes kept of each set
SHARED = 15  # of these, the least number that a linked set has in common with others
KEYS = 16  # smallest hashes that bring linked sets together
BLOCK = 400_000  # shingles in a block, about 3 MB
LONG = 8  # a list this many times longer than the median is probed, not merged


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents linked by shingle similarity.

    Words are runs without white space, A-Z in lower case. A text with fewer
    than ``width`` words is one shingle; a null or blank one has none and links
    with nothing. ``percent`` is the threshold in hundredths, at least 80.

    Returns doc_id, n_shingles and component_id (the smallest linked id), one
    row per id. Of an id with several texts, the one with the smallest
    fingerprint counts. Rows without an id can't be named in a link and are
    left out; other columns of ``docs`` are ignored.
    """
    if percent < 80:
        raise ValueError("the sketch sizes hold for thresholds of 80 and more")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("id is not null")
    sketches = texts.mapInArrow(_sketcher(width), "id long, n long, f1 long, f2 long, low array<long>")
    sketches = sketches.groupBy("id").agg(F.min(F.struct("f1", "f2", "n", "low")).alias("s")).select("id", "s.*")
    sketches = cut_lineage(sketches)

    filled = sketches.where("n > 0")
    classes = filled.groupBy("f1", "f2").agg(F.min("id").alias("rep"))
    reps = filled.join(classes.select(F.col("rep").alias("id"), "f1", "f2"), ["id", "f1", "f2"])
    near = cut_lineage(_with_partners(reps, percent))
    sets = near.select("id").distinct().join(texts, "id").mapInArrow(_set_maker(width), "id long, n long, f1 long, f2 long, items binary")
    sets = cut_lineage(sets.join(near.select("id", "f1", "f2", "low"), ["id", "f1", "f2"]).drop("f1", "f2"))

    first = _search_blocks(sets, percent)
    links = _search_between(sets, first, percent)
    roots = components(links)
    merged = first.join(roots.select(F.col("node").alias("comp"), "root"), "comp", "left")
    merged = merged.select(F.col("id").alias("rep"), F.coalesce("root", "comp").alias("comp"))
    named = classes.join(merged, "rep", "left").select("f1", "f2", F.coalesce("comp", "rep").alias("comp"))
    out = sketches.select("id", "n", "f1", "f2").join(named, ["f1", "f2"], "left")
    return out.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("comp", "id").alias("component_id"))


def _fingerprint(items: np.ndarray) -> tuple[int, int]:
    """Two 64-bit sums over a set, the same in any order."""
    return tuple(int(mix(items ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2))


def _each_set(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[list, list]]:
    for batch in batches:
        ids = batch.column(0)
        for words in batch_words(batch.column(1)):
            yield ids.slice(words.first, words.docs), [items for _, items in shingle_sets(words, width)]


def _sketcher(width: int):
    def run(batches):
        for ids, sets in _each_set(batches, width):
            prints = np.array([_fingerprint(x) for x in sets], np.int64).reshape(-1, 2)
            low = [x[:SKETCH].view(np.int64) for x in sets]
            bounds = np.cumsum([0, *map(len, low)]).astype(np.int32)
            low = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(low)))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]), low],
                ["id", "n", "f1", "f2", "low"],
            )

    return run


def _set_maker(width: int):
    def run(batches):
        for ids, sets in _each_set(batches, width):
            prints = np.array([_fingerprint(x) for x in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(x) for x in sets], pa.int64()), pa.array(prints[:, 0]), pa.array(prints[:, 1]),
                 pa.array([x.tobytes() for x in sets], pa.binary())],
                ["id", "n", "f1", "f2", "items"],
            )

    return run


def _with_partners(reps: DataFrame, percent: int) -> DataFrame:
    """Sets that have enough of their smallest hashes in common with other sets."""
    tokens = reps.select("id", "n", "f1", "f2", F.explode("low").alias("token"))
    per_token = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("c")).where("c > 1").select("token")
    counts = tokens.join(per_token, "token").groupBy("id", "f1", "f2").agg(F.count(F.lit(1)).alias("shared"))
    enough = F.least(F.lit(SHARED), F.ceil(F.col("n") * percent / 100))
    return reps.join(counts, ["id", "f1", "f2"]).where(F.col("shared") >= enough).drop("shared")


class Searcher:
    """Inverted lists over a block of sets, searched by T-occurrence."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent = percent
        self.sizes = np.array([len(x) for x in sets])
        items = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(items, kind="stable")
        self.owner = owner[order]
        self.keys, starts = np.unique(items[order], return_index=True)
        self.bounds = np.append(starts, len(items))

    def search(self, query: np.ndarray) -> np.ndarray:
        """Positions of the sets linked with ``query``."""
        at = np.searchsorted(self.keys, query)
        at[at == len(self.keys)] = 0
        at = at[self.keys[at] == query]
        need = ceil(len(query) * self.percent / 100)
        if len(at) < need:
            return at[:0]
        start, end = self.bounds[at], self.bounds[at + 1]
        order = np.argsort(start - end, kind="stable")  # longest lists first
        start, end = start[order], end[order]
        length = end - start
        # Probing pays where a list is far longer than most.
        skip = min(need - 1, int(np.count_nonzero(length > LONG * length[len(length) // 2])))
        length = length[skip:]
        where = np.repeat(start[skip:] - np.cumsum(length) + length, length) + np.arange(length.sum())
        counts = np.bincount(self.owner[where], minlength=len(self.sizes))
        found = np.flatnonzero(counts >= need - skip)
        total = counts[found]
        for k in range(skip):
            if not len(found):
                break
            members = self.owner[start[k] : end[k]]
            place = np.minimum(np.searchsorted(members, found), len(members) - 1)
            total = total + (members[place] == found)
            alive = total >= need - (skip - 1 - k)
            found, total = found[alive], total[alive]
        union = self.sizes[found] + len(query) - total
        return found[100 * total >= self.percent * union]


def _search_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Components within blocks of sets that have the same smallest hash: id, comp."""
    keyed = sets.withColumn("key", F.col("low")[0])
    blocks = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("c"), F.ceil(F.sum("n") / BLOCK).alias("blocks")).where("c > 1")

    def run(group):
        order = np.argsort(group["id"])
        ids, items = group["id"][order], [group["items"][k] for k in order]
        searcher = Searcher(items, percent)
        comp = np.full(len(ids), -1)
        for seed in range(len(ids)):
            if comp[seed] >= 0:
                continue
            comp[seed], queue = seed, [seed]
            while queue and (comp < 0).any():
                found = searcher.search(items[queue.pop()])
                found = found[comp[found] < 0]
                comp[found] = seed
                queue.extend(found.tolist())
        return ids, ids[comp]

    dealt = keyed.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    found = map_groups(dealt.select("key", "block", "id", "items"), ["key", "block"], run, "id long, comp long")
    return cut_lineage(sets.select("id").join(found, "id", "left").select("id", F.coalesce("comp", "id").alias("comp")).distinct())


def _search_between(sets: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Links between components whose members share one of their smallest hashes: a, b."""
    members = sets.join(first, "id").select("id", "n", "comp", F.explode(F.slice("low", 1, KEYS)).alias("key"))
    sizes = members.groupBy("key", "comp").agg(F.count(F.lit(1)).alias("c"), F.sum("n").alias("n"))
    lists = sizes.groupBy("key").agg(
        F.count(F.lit(1)).alias("comps"), F.max_by("comp", F.struct("c", "comp")).alias("main"), F.ceil(F.sum("n") / BLOCK).alias("blocks")
    )
    lists = lists.where("comps > 1").drop("comps")
    dealt = members.join(lists, "key").withColumn("home", F.pmod(F.xxhash64("id"), "blocks"))
    # Members outside the main component are searched in every block of the list.
    blocks = F.when(F.col("comp") == F.col("main"), F.array("home")).otherwise(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = dealt.select("key", "id", "comp", "home", (F.col("comp") != F.col("main")).alias("asks"), F.explode(blocks).alias("block"))
    dealt = dealt.join(sets.select("id", "items"), "id").select("key", "block", "comp", "asks", (F.col("home") == F.col("block")).alias("listed"), "items")

    def run(group):
        comp, items = group["comp"], group["items"]
        where = np.flatnonzero(group["listed"])
        links = set()
        if len(where):
            searcher = Searcher([items[k] for k in where], percent)
            for k in np.flatnonzero(group["asks"]):
                found = comp[where[searcher.search(items[k])]]
                links.update((comp[k], x) for x in found[found != comp[k]])
        return tuple(np.array(sorted(links), np.int64).reshape(-1, 2).T)

    return map_groups(dealt, ["key", "block"], run, "a long, b long")

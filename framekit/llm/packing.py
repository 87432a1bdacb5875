"""Best-fit packing of tokenised documents by bin completion.

Only lengths matter to a packing, and there are at most ``capacity`` of them.
So Spark counts the pieces of each length, the driver packs this small
histogram into patterns ("one of 700, two of 162, 5,000 times"). It keeps the best
of a few greedy packings, and stops at one that meets the lower bound. Spark then
gives every piece its place from its rank among the pieces of its length. The
driver's work does not grow with the corpus.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framekit.llm.bpe import ByteEncoder
from framekit.llm.shared import cut_lineage

DIVES = 12  # complete packings that the search tries at most
BRANCHES = 6  # items tried at each place of a filling
DEPTH = 3  # places of a filling at which it branches
RUN = 50_000  # pieces that are numbered together

Pattern = tuple[tuple[int, ...], int]  # lengths in a sequence, number of such sequences


def fillings(room: int, below: list[int], most: int, depth: int = 0) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room``: nothing that is left would still fit.

    ``below[x]`` is the largest available length up to x (0 if none). One item
    that fills the room exactly dominates all other ways.
    """
    item = below[min(room, most)]
    if not item:
        yield ()
        return
    if item == room:
        yield (item,)
        return
    for _ in range(BRANCHES if depth < DEPTH else 1):
        if not item:
            break
        for rest in fillings(room - item, below, item, depth + 1):
            yield (item, *rest)
        item = below[item - 1]


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """No packing of these lengths has fewer sequences."""
    sizes = np.arange(len(counts))
    best = -(-int((counts * sizes).sum()) // capacity)
    for small in range(capacity // 2 + 1):
        alone = int(counts[capacity - small + 1 :].sum())
        halves = counts[capacity // 2 + 1 : capacity - small + 1]
        room = int(halves.sum()) * capacity - int((halves * sizes[capacity // 2 + 1 : capacity - small + 1]).sum())
        rest = int((counts[small : capacity // 2 + 1] * sizes[small : capacity // 2 + 1]).sum())
        best = max(best, alone + int(halves.sum()) + max(0, -(-(rest - room) // capacity)))
    return best


def _dive(counts: np.ndarray, capacity: int, choice: int, most: int) -> list[Pattern] | None:
    """One complete packing; None once it must have ``most`` sequences or more.

    The largest piece left is completed by the filling that wastes least;
    ``choice`` 0 takes the best fit for each item in turn instead, and higher
    ones depart from the least waste at every ``choice``-th step.
    """
    left, done, used, step = counts.copy(), [], 0, 0
    volume = int((left * np.arange(len(left))).sum())
    while volume:
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        below = np.maximum.accumulate(np.where(left > 0, np.arange(len(left)), 0)).tolist()
        left[largest] += 1
        found = []
        for rest in fillings(capacity - largest, below, capacity):
            items = Counter((largest, *rest))
            times = min(int(left[x]) // n for x, n in items.items())
            if times:
                found.append((capacity - largest - sum(rest), len(rest), rest, times))
                if choice == 0 or found[-1][0] == 0:
                    break
        if not found:  # a length is needed more often than it is there
            found = [(0, 0, (), 1)]
            rest, room = [], capacity - largest
            spare = left.copy()
            spare[largest] -= 1
            while room and spare[1 : room + 1].any():
                item = int(np.flatnonzero(spare[: room + 1])[-1])
                spare[item] -= 1
                rest.append(item)
                room -= item
            found = [(room, len(rest), tuple(rest), 1)]
        found.sort()
        pick = found[1] if choice > 1 and len(found) > 1 and step % choice == choice - 1 else found[0]
        items = (largest, *pick[2])
        for x in items:
            left[x] -= pick[3]
        done.append((items, pick[3]))
        used += pick[3]
        step += 1
        volume -= sum(items) * pick[3]
        if used + -(-volume // capacity) >= most:
            return None
    return done


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that hold every piece, in as few sequences as the search finds."""
    table = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        table[length] = count
    best, fewest = [], int(table.sum()) + 1
    bound = least_sequences(table, capacity)
    for choice in range(DIVES):
        if fewest <= bound:
            break
        found = _dive(table, capacity, choice, fewest)
        if found is not None:
            best, fewest = found, sum(times for _, times in found)
    return best


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document's tokens, placed in sequences of at most ``capacity``.

    ``tokenizer`` is a byte-level BPE file that every executor can read. Each
    text's ids are followed by ``end_id``; a null text has only that. Longer
    documents are cut into full pieces, the first of which may be shorter.
    Repeated rows are packed each; a null id stays null.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    pieces = cut_lineage(texts.mapInArrow(_cutter(tokenizer, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = 1 + sum(counts.values()) // RUN
    numbered = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(runs)))
    sizes = numbered.groupBy("length", "run").count()
    earlier = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "run").orderBy("doc_id", "piece", "ids_crc32")
    numbered = numbered.withColumn("rank", F.row_number().over(order) - 1).join(sizes, ["length", "run"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank"))
    return numbered.mapInArrow(
        _placer(pack_lengths(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )


def _cutter(tokenizer: str, capacity: int, end_id: int):
    def run(batches):
        encoder = ByteEncoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or "", special=True), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                for k, start in enumerate([0, *range(first, len(ids), capacity)]):
                    part = ids[start : start + (capacity if k else first)]
                    rows.append((doc_id, k, start, len(part), zlib.crc32(part.tobytes())))
            doc_id, *numbers = zip(*rows) if rows else [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip((doc_id, *numbers), kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return run


def _placer(patterns: list[Pattern]):
    """Sequence and offset of each piece from its length and rank."""
    slots, taken, base = [], Counter(), 0
    for items, times in patterns:
        offset = 0
        for length, each in sorted(Counter(items).items()):
            slots.append((length, taken[length], each, base, offset))
            taken[length] += each * times
            offset += length * each
        base += times
    slots.sort()
    length, first, each, base, offset = np.array(slots, np.int64).reshape(-1, 5).T
    firsts = {int(x): first[length == x] for x in np.unique(length)}
    starts = {x: int(np.searchsorted(length, x)) for x in firsts}

    def run(batches):
        for batch in batches:
            sizes, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            slot = np.zeros(len(sizes), np.int64)
            for x in np.unique(sizes).tolist():
                mine = sizes == x
                slot[mine] = starts[x] + np.searchsorted(firsts[x], ranks[mine], "right") - 1
            nth = ranks - first[slot] if len(slot) else slot
            sequence = base[slot] + nth // each[slot]
            place = offset[slot] + nth % each[slot] * sizes
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(place)], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    return run

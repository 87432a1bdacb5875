"""Benchmark decontamination by template windows.

Numbers, units and names become typed placeholders, so a question that was only
given new values keeps its template. Windows of template words are joined by
hash with those of the benchmark; windows that follow each other in document and
item alike make up an occurrence. Windows with too few words besides placeholders
would fit too much, so they are joined by their words as they are. In each occurrence the values in the slots are
compared: a re-parameterised question replaces each old value by one new value
throughout.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framekit.llm.shared import Group, cut_lineage, map_groups
from framekit.llm.words import ALNUM, batch_words, mix, window_hashes

WIDTH = 8  # template words in a window; a shorter item is one window
LITERAL = 4  # of these, at least so many are no placeholders, or the window is compared word by word
FILTER_BITS = 23  # the filter of benchmark windows has 2 ** FILTER_BITS bits, 1 MB
SPREAD = 16  # parts into which the documents that hit one window are dealt
SHIFT = 4  # words by which a new value may be longer or shorter than the old one

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "percent degree degrees dollar dollars cent cents euro euros usd eur mph kmh"
).split()
NUMBERS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()

NUMBER, UNIT, NAME = (np.uint64(x) for x in (11, 12, 13))


def _hashes(words: list[str]) -> np.ndarray:
    return next(batch_words(pa.array([" ".join(words)]), ALNUM)).hash


def _templates(texts: pa.Array, widths: list[int], whole: bool):
    """For each slice of documents and each of ``widths``: the windows' hashes,
    places and forms, and which of them are compared word by word.

    With ``whole``, windows of fewer than WIDTH words are whole texts.

    Every text gives its windows twice where they hold a name: with names as
    placeholders and as they are, since a text in capitals has no names.
    """
    units, numbers = np.sort(_hashes(UNITS)), np.sort(_hashes(NUMBERS))
    for words in batch_words(texts, ALNUM):
        if not len(words.hash):
            continue
        first = words.data[words.start]
        second = words.data[np.minimum(words.start + 1, words.end - 1)]
        is_number = ((first >= 48) & (first < 58)) | np.isin(words.hash, numbers)
        is_unit = np.isin(words.hash, units)
        # A capital after another word of the sentence begins a name.
        before = words.data[np.maximum(words.start - 2, 0)]
        opens = np.isin(before, np.frombuffer(b".!?:;\n\"'|>-", np.uint8)) | (words.data[np.maximum(words.start - 1, 0)] != 32)
        opens[np.searchsorted(words.doc, np.unique(words.doc))] = True
        is_name = (first >= 65) & (first < 91) & (second >= 97) & (second < 123) & ~opens
        # "1,250.50" is one number.
        again = np.zeros(len(first), bool)
        again[1:] = is_number[1:] & is_number[:-1] & (words.doc[1:] == words.doc[:-1]) & (words.start[1:] - words.end[:-1] == 1)
        again[1:] &= words.data[np.maximum(words.start[1:] - 1, 0)] != 32
        keep = ~again
        raw, doc = words.hash[keep], words.doc[keep]
        more = np.flatnonzero(again)
        number = np.cumsum(keep)[more] - 1
        np.add.at(raw, number, mix(words.hash[more] + (words.start[more] - words.start[keep][number]).astype(np.uint64)))
        plain = np.where(is_number[keep], NUMBER, np.where(is_unit[keep], UNIT, raw))
        named = np.where(is_name[keep] & (plain == raw), NAME, plain)
        bounds = np.searchsorted(doc, np.arange(words.docs + 1))
        sizes = np.diff(bounds)
        for width, form in itertools.product(widths, (plain, named)):
            windows = window_hashes(form, width)
            if not len(windows):
                continue
            slots = np.concatenate([[0], np.cumsum(form != raw)])
            exact = slots[width:] - slots[:-width] > width - LITERAL
            fits = doc[width - 1 :] == doc[: len(windows)]
            if whole and width < WIDTH:
                fits &= sizes[doc[: len(windows)]] == width
            if form is named:
                names = np.concatenate([[0], np.cumsum(named != plain)])
                fits &= ~exact & (names[width:] > names[:-width])
            elif exact.any():
                windows = np.where(exact, window_hashes(raw, width), windows)
            yield words.first, doc, bounds, windows, np.flatnonzero(fits), form, raw, width, exact


WINDOWS = "id long, window long, place long, slots binary, copy long, width long, exact long"


def _windows(bits: np.ndarray | None, widths: list[int]):
    """Rows of WINDOWS: those of items, or if there is a filter, those of documents that are in it."""

    def run(batches):
        for batch in batches:
            for first, doc, bounds, windows, at, form, raw, width, exact in _templates(batch.column(1), widths, bits is None):
                if bits is not None:
                    cell = windows[at] >> np.uint64(64 - FILTER_BITS)
                    at = at[(bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8)) & 1 == 1]
                if not len(at):
                    continue
                slots = [b"" if exact[p] else raw[p : p + width][form[p : p + width] != raw[p : p + width]].tobytes() for p in at.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(first + doc[at])),
                        pa.array(windows[at].view(np.int64)),
                        pa.array(at - bounds[doc[at]]),
                        pa.array(slots, pa.binary()),
                        batch.column(2).take(pa.array(first + doc[at])),
                        pa.array(np.full(len(at), width)),
                        pa.array(exact[at].astype(np.int64)),
                    ],
                    ["id", "window", "place", "slots", "copy", "width", "exact"],
                )

    return run


def _filter(windows: DataFrame) -> np.ndarray:
    """Bits of the benchmark's windows; at most 2 ** FILTER_BITS / 64 rows reach the driver."""
    cell = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    parts = windows.select(F.shiftright(cell, 6).alias("part"), F.expr("shiftleft(1L, int({} & 63))".format(f"shiftrightunsigned(window, {64 - FILTER_BITS})")).alias("bit"))
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    for row in parts.groupBy("part").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        bits[row["part"]] = row["bits"]
    return bits.view(np.uint8)


def _chains(hits: dict[int, dict[int, list[int]]], least: float) -> Iterator[list[tuple[int, int]]]:
    """Occurrences of an item, as places in item and document.

    ``hits`` has the document's places for each of the item's. An occurrence
    starts at a hit that no earlier one holds, and goes on at the same distance
    between the places, or at the nearest one within SHIFT. Those that must stay
    under ``least`` places are left out.
    """
    places, seen = sorted(hits), set()
    steps = sorted(range(-SHIFT, SHIFT + 1), key=abs)
    for k, first in enumerate(places):
        if len(places) - k < least:
            return
        for start in sorted(hits[first]):
            if (first, start) in seen:
                continue
            for allowed in (steps[:1], steps):
                offset, chain = start - first, []
                for place in places[k:]:
                    step = next((x for x in allowed if place + offset + x in hits[place]), None)
                    if step is not None:
                        offset += step
                        chain.append((place, place + offset))
                yield chain
            seen.update(chain)


def _judge(share: float, consistency: float):
    """The best occurrence of an item in a text, if one is good enough."""

    def run(group: Group) -> tuple:
        hits: dict[int, dict[int, list[int]]] = {}
        for row, (place, at) in enumerate(zip(group["item_place"].tolist(), group["place"].tolist())):
            hits.setdefault(place, {}).setdefault(at, []).append(row)
        places, telling = int(group["places"][0]), int(group["telling"][0])
        exact = {place for place, e in zip(group["item_place"].tolist(), group["exact"].tolist()) if e}
        best = None
        for chain in _chains(hits, share * (telling or places)):
            # With new values, only the windows that are compared as templates can be found.
            found = max(len(chain) / places, sum(place not in exact for place, _ in chain) / max(telling, 1))
            if found < share:
                continue
            rows = [row for place, at in chain for row in hits[place][at]]
            values = {pair for row in rows for pair in zip(group["item_slots"][row].tolist(), group["slots"][row].tolist())}
            kept = len({old for old, _ in values}) / len(values) if values else 1.0
            if kept >= consistency:
                best = max(best or (0.0,), (found, kept, chain[0][1], chain[-1][1]))
                if best[:2] == (1.0, 1.0):
                    break
        rows = slice(0, int(best is not None))
        numbers = [np.array([x]) for x in best or (0.0, 0.0, 0, 0)]
        return tuple(c[rows] for c in (group["id"], group["item"], *numbers))

    return run


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    share: float = 0.5,
    consistency: float = 0.75,
) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other values.

    An item is found where at least ``share`` of its windows occur one after
    another in the document, and at least ``consistency`` of the values in their
    slots have one counterpart each. Other occurrences in the same document don't
    matter. An item of fewer than WIDTH words is found where all of it occurs, so
    one that is a single common word is in most documents. Items whose windows all
    have fewer than LITERAL words besides values are found with their own values
    only. Items without words or id are never found. A null text is empty.

    Returns doc_id, item_id, and of the item's best occurrence share, consistency,
    first_word and last_word (the places of its first and last window in the
    document's template).
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    texts, items = (df.withColumn("copy", F.xxhash64("text")) for df in (texts, items))
    known = cut_lineage(items.mapInArrow(_windows(None, list(range(1, WIDTH + 1))), WINDOWS).distinct())
    sizes = known.groupBy("id", "copy").agg(F.countDistinct("place").alias("places"), F.countDistinct(F.when(F.col("exact") == 0, F.col("place"))).alias("telling"))
    widths = [r["width"] for r in known.select("width").distinct().collect()]  # at most WIDTH

    # A passage may be in a third of all documents, so its hits are dealt out.
    hits = texts.mapInArrow(_windows(_filter(known), widths), WINDOWS).drop("width", "exact").withColumn("part", F.pmod(F.xxhash64("id"), F.lit(SPREAD)))
    spread = known.join(sizes, ["id", "copy"]).select(
        F.col("id").alias("item"), F.col("copy").alias("item_copy"), "window", F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), "exact", "places", "telling"
    )
    spread = spread.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    pairs = hits.join(spread, ["window", "part"]).drop("window", "part")
    # Different texts may have one id, so each is judged by itself.
    names = ["share", "consistency", "first_word", "last_word"]
    found = map_groups(pairs, ["id", "item", "copy", "item_copy"], _judge(share, consistency), "doc_id long, item_id long, share double, consistency double, first_word long, last_word long")
    return found.groupBy("doc_id", "item_id").agg(F.max(F.struct(*names)).alias("best")).select("doc_id", "item_id", *[f"best.{x}" for x in names])

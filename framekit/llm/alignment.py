"""Tokens of two tokenizers, aligned by the bytes they cover.

Where tokens of both tokenizers end at the same byte, the text is cut into
groups. A range of bytes gives a fragment: tokens before its first common end
(an open prefix), closed groups, and tokens after its last one (an open suffix).
Joining two neighbouring fragments is associative, so very long documents are cut
into ranges, worked on in many tasks and put together in a tree; only the open
ends travel up it.

A word with the space before it is tokenised the same way wherever it stands, so
each task aligns a word once. How often two ids are linked in the whole corpus is
looked up in blocks of ids: no task holds all pairs or a whole block's links.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framekit.llm.bpe import ByteEncoder
from framekit.llm.shared import cut_lineage

RANGE = 1 << 16  # characters in a range; documents of one range are done in one go
FAN = 64  # fragments that are joined at once; strings hold 2 GB, so three levels are enough
LEVELS = 3
SLICE = 2 << 20  # characters of a slice, the unit in which links are stored
MOST_ENTRIES = 65_535  # texts in a slice
BLOCKS = 16  # parts of the table of linked ids
SLICES_TOGETHER = 500  # slices that a task looks up in one block
KEPT_UNITS = 400_000  # words that a task remembers

# A stretch from a space after another character to the next such space. Neither
# kind of tokenizer merges across its start.
UNIT = re.compile(r" (?:[^ ]++|(?<=\s) ++)*+")
CUT = re.compile(r"(?<=\S) ")

ENTRY = "key long, doc_id long, start long, n_a long, n_b long, n_groups long, n_links long, digest string, groups binary"
PART = "block int, n_pairs int, n_links int, pairs binary, counts binary, places binary"
SLICES = f"key long, doc_id long, place long, fragment binary, entries array<struct<{ENTRY}>>, parts array<struct<{PART}>>"
ENTRY_TYPE = pa.struct([(c.split()[0], {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[c.split()[1]]) for c in ENTRY.split(", ")])
PART_TYPE = pa.struct([(c.split()[0], {"int": pa.int32(), "binary": pa.binary()}[c.split()[1]]) for c in PART.split(", ")])
SLICES_TYPE = pa.schema([*[(c, pa.int64()) for c in ("key", "doc_id", "place")], ("fragment", pa.binary()), ("entries", pa.list_(ENTRY_TYPE)), ("parts", pa.list_(PART_TYPE))])


class Tokens(NamedTuple):
    """Neighbouring tokens of both tokenizers from byte ``start`` on: ids and ends."""

    start: int
    a: np.ndarray
    a_end: np.ndarray
    b: np.ndarray
    b_end: np.ndarray

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after ``low`` and up to ``high``."""
        a, b = (slice(*np.searchsorted(ends, [low, high], "right")) for ends in (self.a_end, self.b_end))
        return Tokens(max(low, self.start), self.a[a], self.a_end[a], self.b[b], self.b_end[b])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(self.start, *(np.concatenate(pair) for pair in zip(self[1:], other[1:])))

    def common(self) -> np.ndarray:
        return np.intersect1d(self.a_end, self.b_end, assume_unique=True)

    def pack(self) -> bytes:
        return np.concatenate([[self.start, len(self.a), len(self.b)], *self[1:]]).astype(np.int64).tobytes()


def unpack(data: np.ndarray) -> tuple[Tokens, np.ndarray]:
    """Tokens at the beginning of ``data``, and the rest of it."""
    start, a, b = data[:3].tolist()
    bounds = np.cumsum([3, a, a, b, b])
    return Tokens(start, *(data[x:y] for x, y in zip(bounds, bounds[1:]))), data[bounds[-1] :]


class Fragment(NamedTuple):
    """The open ends of a range; without a common end, all its tokens are the head."""

    head: Tokens
    tail: Tokens | None


def fragment(tokens: Tokens) -> tuple[Fragment, Tokens | None]:
    """Open ends and closed groups of neighbouring tokens."""
    ends = tokens.common()
    if not len(ends):
        return Fragment(tokens, None), None
    closed = tokens.between(ends[0], ends[-1]) if len(ends) > 1 else None
    return Fragment(tokens.between(-1, ends[0]), tokens.between(ends[-1], 1 << 62)), closed


def join(left: Fragment, right: Fragment) -> tuple[Fragment, Tokens | None]:
    """The fragment of two neighbours, and the groups that close between them."""
    middle = (left.tail or left.head) + right.head
    ends = middle.common()
    if left.tail and right.tail:
        return Fragment(left.head, right.tail), middle if len(ends) else None
    if not len(ends):
        return (Fragment(left.head, middle) if left.tail else Fragment(middle, None)), None
    low = middle.start if left.tail else ends[0]
    head = left.head if left.tail else middle.between(-1, ends[0])
    tail = right.tail or middle.between(ends[-1], 1 << 62)
    return Fragment(head, tail), middle.between(low, ends[-1]) if ends[-1] > low else None


def group_texts(tokens: Tokens) -> tuple[list[str], np.ndarray]:
    """Each closed group as text, and its end."""
    ends = tokens.common()
    a_at = [0, *np.searchsorted(tokens.a_end, ends, "right").tolist()]
    b_at = [0, *np.searchsorted(tokens.b_end, ends, "right").tolist()]
    a, b = list(map(str, tokens.a.tolist())), list(map(str, tokens.b.tolist()))
    bounds = zip(a_at, a_at[1:], b_at, b_at[1:])
    return [f"{a[i] if j - i == 1 else ','.join(a[i:j])}|{b[k] if m - k == 1 else ','.join(b[k:m])}" for i, j, k, m in bounds], ends


def link_pairs(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Both ids (as one number) of all tokens that overlap, and the first's end."""
    first = np.searchsorted(tokens.b_end, np.concatenate([[tokens.start], tokens.a_end[:-1]]), "right")
    last = np.searchsorted(tokens.b_end, tokens.a_end, "left")
    sizes = last - first + 1
    b = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return (tokens.b[b] << 16 | np.repeat(tokens.a, sizes)).astype(np.uint32), np.repeat(tokens.a_end, sizes)


class Aligner:
    """Both tokenizers, and the words that a task has aligned so far."""

    def __init__(self, byte_bpe: str, piece_bpe: str):
        self.encoder = ByteEncoder(byte_bpe)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_bpe)
        names = [self.pieces.id_to_piece(k) for k in range(self.pieces.get_piece_size())]
        self.sizes = np.array([1 if self.pieces.is_byte(k) else len(name.replace("▁", " ").encode()) for k, name in enumerate(names)])
        self.space = names.index("▁")
        if max(len(names), len(self.encoder.sizes)) > 1 << 16:
            raise ValueError("vocabularies of more than 65,536 ids are not supported")
        self.forget()

    def forget(self) -> None:
        self.units: dict[str, int] = {}
        self.texts: list[str] = []
        self.facts = np.zeros((4, 0), np.int64)  # tokens of both kinds, groups, links
        self.links, self.first_link = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def keeps(self, text: str) -> bool:
        """Do the second tokenizer's pieces give the text back?"""
        return "▁" not in text and self.pieces.normalize(text[1:]) in (text.replace(" ", "▁"), "")

    def tokens(self, text: str, start: int = 0) -> Tokens:
        """All tokens of a text that begins with a space."""
        a = self.encoder.encode(text).astype(np.int64)
        b = np.array(self.pieces.encode(text[1:]) if text != " " else [self.space], np.int64)
        return Tokens(start, a, start + np.cumsum(self.encoder.sizes[a]), b, start + np.cumsum(self.sizes[b]))

    def _learn(self, units: list[str]) -> None:
        """Align words that are new to this task; joined, they are one text."""
        blank = [u for u in units if u[-1].isspace()]
        solid = [u for u in units if not u[-1].isspace()]
        for batch in [*([u] for u in blank), solid]:
            text = "".join(batch)
            if not text:
                continue
            if not self.keeps(text):
                if len(batch) == 1:
                    self._remember(batch, [""], np.full((4, 1), -1), np.zeros(0, np.uint32))
                else:
                    good = [u for u in batch if self.keeps(u)]
                    self._learn(good)
                    for u in set(batch) - set(good):
                        self._learn([u])
                continue
            tokens = self.tokens(text)
            ends = np.cumsum([len(u.encode()) for u in batch])
            texts, group_end = group_texts(tokens)
            pairs, link_end = link_pairs(tokens)
            totals = np.array([np.searchsorted(x, ends, "right") for x in (tokens.a_end, tokens.b_end, group_end, link_end)])
            at = [0, *totals[2].tolist()]
            self._remember(batch, [";".join(texts[i:j]) for i, j in zip(at, at[1:])], np.diff(totals, prepend=0), pairs)

    def _remember(self, units: list[str], texts: list[str], facts: np.ndarray, pairs: np.ndarray) -> None:
        self.units.update(zip(units, range(len(self.texts), len(self.texts) + len(units))))
        self.texts += texts
        sizes = np.maximum(facts[3], 0)
        self.first_link = np.concatenate([self.first_link, len(self.links) + np.cumsum(sizes) - sizes])
        self.links = np.concatenate([self.links, pairs])
        self.facts = np.concatenate([self.facts, facts], 1)

    def slice(self, rows: list[tuple[int | None, str | None]]) -> dict:
        """A slice of whole texts: their entries, and all their links."""
        units = [UNIT.findall(f" {text}") if text else [] for _, text in rows]
        flat = [u for each in units for u in each]
        if len(self.units) > KEPT_UNITS:
            self.forget()
        codes = list(map(self.units.get, flat))
        if None in codes:
            self._learn(list({u: 0 for u, c in zip(flat, codes) if c is None}))
            codes = list(map(self.units.get, flat))
        at = np.cumsum([0, *map(len, units)]).tolist()
        number = np.array(codes, np.int64)
        owner = np.repeat(np.arange(len(rows)), np.diff(at))
        bad = np.bincount(owner, self.facts[0, number] < 0, len(rows)) > 0
        number, owner = number[~bad[owner]], owner[~bad[owner]]
        facts = np.array([np.bincount(owner, self.facts[k, number], len(rows)) for k in range(4)], np.int64).T.tolist()
        entries = []
        for k, (doc_id, _) in enumerate(rows):
            digest = ""
            if units[k] and not bad[k]:
                digest = hashlib.sha256(";".join(map(self.texts.__getitem__, codes[at[k] : at[k + 1]])).encode()).hexdigest()
            entries.append((None, doc_id, 0, *facts[k], digest, None))
        sizes = self.facts[3, number]
        place = np.repeat(self.first_link[number] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return {"entries": entries, "parts": link_parts(self.links[place], np.repeat(owner, sizes))}


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, piece_bpe: str) -> Aligner:
    """One aligner for each Python worker, so that later tasks know its words."""
    return Aligner(byte_bpe, piece_bpe)


def _shrink(values: np.ndarray) -> bytes:
    """Numbers in compressed form, their first bytes first."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return pa.compress(np.ascontiguousarray(planes).tobytes(), "zstd", asbytes=True)


def _unshrink(data: bytes, kind: type, n: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _block(pairs: np.ndarray) -> np.ndarray:
    """All pairs of one id of the second tokenizer are in one block."""
    return (pairs >> np.uint32(16)) * np.uint32(2654435761) >> np.uint32(28)


def link_parts(pairs: np.ndarray, owner: np.ndarray) -> list[tuple]:
    """Links of a slice by block: each pair, how often it is linked, and in which texts."""
    order = np.sort((_block(pairs).astype(np.uint64) << np.uint64(32) | pairs) << np.uint64(16) | owner.astype(np.uint64))
    place, pairs = order.astype(np.uint16), (order >> np.uint64(16)).astype(np.uint32)
    bounds = np.searchsorted(order >> np.uint64(48), np.arange(BLOCKS + 1)).tolist()
    out = []
    for block, (i, j) in enumerate(zip(bounds, bounds[1:])):
        if j > i:
            kinds, counts = np.unique(pairs[i:j], return_counts=True)
            out.append((block, len(kinds), j - i, _shrink(kinds), _shrink(counts.astype(np.uint32)), _shrink(place[i:j])))
    return out


def _rows(rows: list[dict]) -> pa.RecordBatch:
    names = {"entries": ENTRY_TYPE.names, "parts": PART_TYPE.names}
    plain = [{k: [dict(zip(names[k], x)) for x in v] if k in names else v for k, v in row.items()} for row in rows]
    return pa.RecordBatch.from_pylist(plain, SLICES_TYPE)


def _closed(groups: list[tuple[int, int | None, Tokens]]) -> Iterator[dict]:
    """Slices of groups that ranges closed: (document, its id, tokens) each."""
    for first in range(0, len(groups), FAN):
        entries, pairs, owner = [], [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for k, (key, doc_id, tokens) in enumerate(groups[first : first + FAN]):
            texts, _ = group_texts(tokens)
            found, _ = link_pairs(tokens)
            entries.append((key, doc_id, tokens.start, len(tokens.a), len(tokens.b), len(texts), len(found), None, ";".join(texts).encode()))
            pairs.append(found)
            owner.append(np.full(len(found), k))
        yield {"entries": entries, "parts": link_parts(np.concatenate(pairs), np.concatenate(owner))}


def _whole(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows.append((doc_id, text.as_py()))
                size += len(rows[-1][1] or "")
                if size > SLICE or len(rows) == MOST_ENTRIES:
                    yield _rows([aligner.slice(rows)])
                    rows, size = [], 0
            if rows:
                yield _rows([aligner.slice(rows)])

    return run


def cut_ranges(text: str, width: int) -> Iterator[tuple[str, int, int, int]]:
    """Ranges of about ``width`` characters of a text that begins with a space.

    Each has the words that it touches in full, the bytes of these before it, its
    own bytes and its first byte. A word of ``width`` characters isn't cut.
    """
    cuts, at = [(0, 0, 0)], width  # place, first and last character of its word
    while at < len(text):
        after = CUT.search(text, at + 1)
        end = after.start() if after else len(text)
        begin = at
        while begin >= 0 and not (text[begin] == " " and (begin == 0 or not text[begin - 1].isspace())):
            begin = text.rfind(" ", max(0, at - width), begin)
        if begin >= 0 and end - begin < width:
            cuts.append((at, begin, end))
            at += width
        else:
            at = end + 1
    cuts.append((len(text), len(text), len(text)))
    start = 0
    for (low, begin, _), (high, _, end) in zip(cuts, cuts[1:]):
        own = len(text[low:high].encode())
        yield text[begin:end], len(text[begin:low].encode()), own, start
        start += own


def _cut(files: tuple[str, str], width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            for key, doc_id, text in zip(*(c for c in batch.columns)):
                text = f" {text.as_py()}"
                pieces = cut_ranges(text, width) if aligner.keeps(text) else [(None, 0, 0, 0)]
                for place, piece in enumerate(pieces):
                    row = [key.as_py(), doc_id.as_py(), place, *piece]
                    yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, kinds)], names)

    names = ["key", "doc_id", "place", "text", "lead", "own", "start"]
    kinds = [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 3
    return run


def _ranges(files: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*files)
        for batch in batches:
            for key, doc_id, place, text, lead, own, start in zip(*(c for c in batch.columns)):
                row = {"key": key.as_py(), "doc_id": doc_id.as_py(), "place": place.as_py()}
                if not text.is_valid:  # the tokens don't give the text back
                    yield _rows([{"entries": [(row["key"], row["doc_id"], 0, 0, 0, 0, 0, None, b"")], "parts": []}])
                    continue
                low, high = start.as_py(), start.as_py() + own.as_py()
                every = aligner.tokens(text.as_py(), low - lead.as_py())
                # A token belongs to the range in which it begins.
                begins = [np.concatenate([[every.start], ends[:-1]]) for ends in (every.a_end, every.b_end)]
                a, b = (slice(*np.searchsorted(x, [low, high], "left")) for x in begins)
                ends, closed = fragment(Tokens(low, every.a[a], every.a_end[a], every.b[b], every.b_end[b]))
                row["fragment"] = ends.head.pack() + (ends.tail.pack() if ends.tail else b"")
                yield _rows([row | next(_closed([(row["key"], row["doc_id"], closed)] if closed else []), {})])

    return run


def _level(last: bool):
    """Join the fragments of each document that are neighbours on this level."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ends, closed = None, None, []

        def finish() -> Iterator[pa.RecordBatch]:
            key, doc_id, place = now
            if last:
                closed.extend((key, doc_id, t) for t in ends if t and len(t.a))
                yield from (_rows([row]) for row in _closed(closed))
            else:
                slices = list(_closed(closed)) or [{}]
                packed = ends.head.pack() + (ends.tail.pack() if ends.tail else b"")
                yield _rows([{"key": key, "doc_id": doc_id, "place": place, "fragment": packed} | slices[0], *slices[1:]])
            closed.clear()

        for batch in batches:
            for key, doc_id, place, data in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "place", "fragment"))):
                head, rest = unpack(np.frombuffer(data, np.int64))
                this = Fragment(head, unpack(rest)[0] if len(rest) else None)
                if now == (key, doc_id, place // FAN):
                    ends, more = join(ends, this)
                    if more:
                        closed.append((key, doc_id, more))
                else:
                    if now:
                        yield from finish()
                    now, ends = (key, doc_id, place // FAN), this
        if now:
            yield from finish()

    return run


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each pair, by block. Rows with n_links hold a slice's counts."""
    waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def merge(block: int) -> tuple[np.ndarray, np.ndarray]:
        pairs, counts = (np.concatenate(x) for x in zip(*waiting[block]))
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        first = np.flatnonzero(np.diff(pairs, prepend=-1 if not len(pairs) else ~pairs[:1]))
        waiting[block] = [(pairs[first], np.add.reduceat(counts[order], first))]
        return waiting[block][0]

    for batch in batches:
        for block, n, pairs, counts, wide in zip(*(c.to_pylist() for c in batch.columns)):
            waiting.setdefault(block, []).append((_unshrink(pairs, np.uint32, n), _unshrink(counts, np.int64 if wide else np.uint32, n).astype(np.int64)))
            if len(waiting[block]) == FAN:
                merge(block)
    rows = [(block, len(x[0]), _shrink(x[0]), _shrink(x[1]), True) for block in waiting for x in [merge(block)]]
    for row in rows:
        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.bool_()))], ["block", "n_pairs", "pairs", "counts", "wide"])


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each text's links in a block, whose totals come before its slices."""
    names = ["slice", "entry", "n_best", "count_sum"]
    for batch in batches:
        for part, n_pairs, n_links, pairs, counts, places in zip(*(batch.column(c).to_pylist() for c in ("slice", "n_pairs", "n_links", "pairs", "counts", "places"))):
            pairs = _unshrink(pairs, np.uint32, n_pairs)
            if places is None:
                known, totals = pairs, _unshrink(counts, np.int64, n_pairs)
                second = pairs >> np.uint32(16)
                most = np.zeros(1 << 16, np.int64)
                np.maximum.at(most, second, totals)
                best = totals == most[second]
                continue
            each = np.searchsorted(known, pairs)
            times = _unshrink(counts, np.uint32, n_pairs)
            entry = _unshrink(places, np.uint16, n_links).astype(np.int64)
            total = np.repeat(totals[each], times)
            # In two halves, as floating-point sums are exact only up to 2**53.
            low, high = np.bincount(entry, total & 0xFFFFFF), np.bincount(entry, total >> 24)
            found = np.flatnonzero(low + high)
            values = np.bincount(entry, np.repeat(best[each], times)), low.astype(np.int64) + (high.astype(np.int64) << 24)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), part)), pa.array(found.astype(np.int32)), *(pa.array(v[found].astype(np.int64)) for v in values)], names)


SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document that was cut into ranges, from its groups in order."""
    now, digest, sums = None, None, None

    def row() -> pa.RecordBatch:
        values = [now[1], *sums, digest.hexdigest() if sums[0] else ""]
        return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(values, [pa.int64()] * 7 + [pa.string()])], ["doc_id", *SUMS, "groups_sha256"])

    for batch in batches:
        for key, doc_id, groups, *numbers in zip(*(batch.column(c).to_pylist() for c in ("key", "doc_id", "groups", *SUMS))):
            if now != (key, doc_id):
                if now:
                    yield row()
                now, digest, sums = (key, doc_id), hashlib.sha256(groups), numbers
            else:
                digest.update(b";" + groups)
                sums = [x + y for x, y in zip(sums, numbers)]
    if now:
        yield row()


def align_tokenizers(docs: DataFrame, byte_bpe: str, piece_bpe: str, id_col: str = "doc_id", text_col: str = "text", width: int = RANGE) -> DataFrame:
    """How the tokens of two tokenizers lie over each text, with a space before it.

    ``byte_bpe`` is a byte-level BPE file and ``piece_bpe`` a sentencepiece model;
    every executor must see both. Returns for each row doc_id, n_a and n_b (tokens),
    n_groups, n_links (tokens of both that overlap), n_best (links whose ids are
    linked in the corpus more often than, or as often as, any other for the second
    id), count_sum (how often each link's ids are linked in the corpus, summed up)
    and groups_sha256, the hash of all groups as text (``a1,a2|b1;a3|b2``).

    Texts that are null, empty or not kept by the second tokenizer's normalisation
    have no tokens: zeros and an empty hash. Repeated rows give a row each.
    """
    files = (byte_bpe, piece_bpe)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") >= width, F.lit(False))
    stages = [rows.where(~is_long).mapInArrow(_whole(files), SLICES)]
    ranges = rows.where(is_long).select(F.monotonically_increasing_id().alias("key"), "doc_id", "text")
    ranges = ranges.mapInArrow(_cut(files, width), "key long, doc_id long, place long, text string, lead long, own long, start long")
    stages.append(ranges.repartition("key", "place").mapInArrow(_ranges(files), SLICES))
    slices = []
    for level in range(-1, LEVELS):
        if level >= 0:
            group = F.floor(F.col("place") / FAN)
            below = slices[-1].where("fragment is not null").select("key", "doc_id", "place", "fragment").repartition("key", group)
            stages.append(below.sortWithinPartitions("key", "doc_id", "place").mapInArrow(_level(level == LEVELS - 1), SLICES))
        for stage in stages:
            slices.append(cut_lineage(stage.withColumn("slice", F.monotonically_increasing_id() * 8 + len(slices))))
        stages = []
    every = slices[0]
    for more in slices[1:]:
        every = every.union(more)

    parts = every.select("slice", F.explode("parts").alias("part")).select("slice", "part.*")
    pairs = "block int, n_pairs int, pairs binary, counts binary, wide boolean"
    totals = parts.select("block", "n_pairs", "pairs", "counts", F.lit(False)).mapInArrow(_sum_pairs, pairs)
    totals = totals.repartition("block").mapInArrow(_sum_pairs, pairs)
    copies = 1 + every.count() // SLICES_TOGETHER
    none = F.lit(None)
    totals = totals.select(none.cast("long").alias("slice"), "block", "n_pairs", none.cast("int").alias("n_links"), "pairs", "counts", none.cast("binary").alias("places"))
    totals = totals.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))))
    parts = parts.withColumn("copy", F.pmod(F.xxhash64("slice"), F.lit(copies)))
    looked = totals.unionByName(parts).repartition("block", "copy").sortWithinPartitions("block", "copy", F.col("slice").asc_nulls_first())
    sums = looked.mapInArrow(_look_up, "slice long, entry int, n_best long, count_sum long")
    sums = sums.groupBy("slice", "entry").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))

    entries = every.select("slice", F.posexplode("entries").alias("entry", "e")).select("slice", "entry", "e.*")
    entries = entries.join(sums, ["slice", "entry"], "left").fillna(0, ["n_best", "count_sum"])
    short = entries.where("digest is not null").select("doc_id", *SUMS, F.col("digest").alias("groups_sha256"))
    cut = entries.where("digest is null").repartition("key").sortWithinPartitions("key", "start")
    return short.union(cut.mapInArrow(_finish, ", ".join(["doc_id long", *(f"{c} long" for c in SUMS), "groups_sha256 string"])))

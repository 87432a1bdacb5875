"""Which values a reader schema can read, of those written under other schemas.

Whether it can may depend on the value: a union's branch, or an enum's symbol. So
each datum is walked through once, without building its values.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .avro_rows import value_reader
from .avro_schema import Array, Enum, Field, Map, Primitive, Record, Ref, Union, resolves

BAD_PAYLOAD, BAD_VALUE, OK = "bad_payload", "incompatible_value", "ok"

Walk = Callable[[bytes, int], tuple[bool, int]]


def _source(writer: Record, field: Field) -> Field | None:
    """The writer's field that ``field`` reads: the one of its name, else of an alias."""
    return next((f for f in map(writer.field, (field.name, *field.aliases)) if f), None)


def reads_some(writer, reader) -> bool:
    """Whether ``reader`` can read any value of ``writer``."""
    if isinstance(writer, Union):
        return any(reads_some(b, reader) for b in writer.branches)
    if isinstance(reader, Union):
        return any(reads_some(writer, b) for b in reader.branches)
    if isinstance(writer, Record) and isinstance(reader, Record):
        sources = [(_source(writer, f), f) for f in reader.fields]
        return all(reads_some(s.type, f.type) if s else f.has_default for s, f in sources)
    if isinstance(writer, Enum) and isinstance(reader, Enum):
        return not set(writer.symbols).isdisjoint(reader.symbols)
    if isinstance(writer, (Array, Map)):
        return type(writer) is type(reader)  # an empty one, if no other
    return resolves(writer, reader)


def _walk(writer, reader, records: dict) -> Walk:
    """Function of (bytes, position) that tells whether ``reader`` can read the
    value there, and the position after it."""
    if isinstance(writer, Union):
        branches = [_walk(b, reader, records) for b in writer.branches]
        number = value_reader(Primitive("int"), None, records)

        def walk(data, at):
            k, at = number(data, at)
            if not 0 <= k < len(branches):
                raise ValueError("no such branch")
            return branches[k](data, at)

        return walk
    over = value_reader(writer, None, records)
    if reader is None or not reads_some(writer, reader):
        return lambda data, at: (reader is None, over(data, at)[1])
    if isinstance(reader, Union):
        exact = next((b for b in reader.branches if b == writer), None)
        return _walk(writer, exact or next(b for b in reader.branches if reads_some(writer, b)), records)
    if isinstance(writer, Record) and isinstance(reader, Record):
        asked = {_source(writer, f).name: f.type for f in reader.fields if _source(writer, f)}
        parts = [_walk(f.type, asked.get(f.name), records) for f in writer.fields]

        def walk(data, at):
            fits = True
            for part in parts:
                one, at = part(data, at)
                fits = fits and one
            return fits, at

        return walk
    if isinstance(writer, Enum):

        def walk(data, at):
            symbol, at = over(data, at)
            return symbol in reader.symbols, at

        return walk
    if isinstance(writer, (Array, Map)):
        kind = "items" if isinstance(writer, Array) else "values"
        item = _walk(getattr(writer, kind), getattr(reader, kind), records)
        number, text = (value_reader(Primitive(p), None, records) for p in ("long", "string"))

        def walk(data, at):
            fits = True
            while True:
                count, at = number(data, at)
                if not count:
                    return fits, at
                if count < 0:  # the block's size in bytes follows
                    _, at = number(data, at)
                for _ in range(abs(count)):
                    if kind == "values":
                        _, at = text(data, at)
                    one, at = item(data, at)
                    fits = fits and one

        return walk
    return lambda data, at: (True, over(data, at)[1])


def fit(payload: Column, schema_id: Column, writers: dict[int, object], reader) -> Column:
    """``ok``, ``incompatible_value``, or ``bad_payload`` where the bytes are no datum
    of the writer. ``writers`` holds the schemas of which ``reader`` reads some values."""

    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        walks = {i: _walk(w, reader, {}) for i, w in writers.items()}
        for data, ids in batches:
            out = []
            for datum, i in zip(data.to_pylist(), ids.to_pylist()):
                try:
                    out.append(None if datum is None else OK if walks[i](datum, 0)[0] else BAD_VALUE)
                except (IndexError, ValueError, struct.error):
                    out.append(BAD_PAYLOAD)
            yield pa.array(out, pa.string())

    return F.arrow_udf(judge, "string")(payload, schema_id)

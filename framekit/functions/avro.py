"""Avro binary decoding and encoding as generated Spark Column expressions.

A writer schema (from the catalog) becomes a short chain of projections: one
projection per field reads that field at the current byte position and moves
the position on. Every row names its own writer by the id in its frame, so each
step is a ``CASE`` over the writer ids the plan knows. The chain stays in the
JVM and keeps each expression small, whatever the number of fields.

That serves flat records of null, boolean, int, long, string, bytes and unions
of these. Rows whose writer has other types (floating point, enums, arrays, maps,
nested records, ...) are read by ``framekit.functions.avro_rows`` in Arrow batches.

Writers of one layout share their steps, so a plan grows with the layouts in the
catalog and not with its schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import binary as B
from .avro_rows import decode_rows, encode_rows
from .avro_schema import Field, Primitive, Record, Union, resolves, spark_type
from .fence import fence

BAD_PAYLOAD = "bad_payload"
INCOMPATIBLE = "incompatible_schema"

_LEN_MAX = 10  # a long varint
_INT_MAX = 5  # an int varint
_FLAT = ("null", "boolean", "int", "long", "string", "bytes")


def _is_null(t) -> bool:
    return isinstance(t, Primitive) and t.name == "null"


def _fields_of(schema) -> list[Field]:
    """Writer fields; a bare primitive schema is read as one field named ``value``."""
    if isinstance(schema, Record):
        return list(schema.fields)
    return [Field("value", schema)]


def _as_record(schema) -> Record:
    return schema if isinstance(schema, Record) else Record("", tuple(_fields_of(schema)))


def _is_flat(t, logical: bool) -> bool:
    """Can the expressions read this type? With ``logical``, not where it has one."""
    if isinstance(t, Union):
        return len([b for b in t.branches if not _is_null(b)]) < 2 and all(_is_flat(b, logical) for b in t.branches)
    return isinstance(t, Primitive) and t.name in _FLAT and not (logical and t.logical)


def _layouts(writers: dict[int, object], reader) -> tuple[dict[int, list[int]], dict[int, object], set[int]]:
    """Schema ids by layout, each layout's schema, and the layouts that the
    expressions can read."""
    ids: dict[str, list[int]] = {}
    for i, w in writers.items():
        ids.setdefault(repr([(f.name, f.type) for f in _fields_of(w)]), []).append(i)
    asked = {f.name: f.type for f in _fields_of(reader)}
    schemas = {k: writers[found[0]] for k, found in enumerate(ids.values())}
    flat = {
        k for k, w in schemas.items()
        if all(_is_flat(f.type, False) and (f.name not in asked or _is_flat(asked[f.name], True) or _is_widened(asked[f.name])) for f in _fields_of(w))
    }
    return dict(enumerate(ids.values())), schemas, flat


def _is_widened(t) -> bool:
    """A reader's float or double, which a writer's int or long casts to."""
    return isinstance(t, Primitive) and t.name in ("float", "double")


def _read_primitive(name: str, payload: Column, pos: Column, vi: tuple, vl: tuple):
    """(value, new_pos, failed) for one primitive at ``pos``; ``vi`` and ``vl``
    are the (raw, length) columns of the int- and long-sized varint there."""
    if name == "null":
        return F.lit(None), pos, F.lit(False)
    if name == "boolean":
        b = B.byte_at(payload, pos)
        return b == F.lit(1), pos + F.lit(1), b.isNull()
    if name == "int":
        raw, ln = vi
        return B.zigzag_int(raw), pos + ln, ln.isNull()
    if name == "long":
        raw, ln = vl
        return B.zigzag_long(raw), pos + ln, ln.isNull()
    if name in ("string", "bytes"):
        # A length fits 5 varint bytes: payloads are far below 2^35 bytes.
        raw, ln = vi
        n = B.zigzag_long(raw)
        start = pos + ln
        remaining = F.octet_length(payload) - start + F.lit(1)
        ok = ln.isNotNull() & (n >= F.lit(0)) & (n <= remaining)
        size = F.when(ok, n).cast("int")
        body = F.substring(payload, start, size)
        value = B.utf8_text(body) if name == "string" else body
        return value, start + size, ~ok
    raise NotImplementedError(f"Avro type {name} is not supported by the expression decoder")


def decode_avro(
    df: DataFrame,
    col: str,
    writers: dict[int, object],
    reader,
    prefix: str,
    *,
    incompatible: str = INCOMPATIBLE,
    unknown_ids_error: str = "unknown_schema",
) -> DataFrame:
    """Decode framed Avro bytes in column ``col``.

    ``writers`` maps each schema id the catalog knows as Avro to its parsed
    schema, ``reader`` is the schema to project onto. Adds ``{prefix}schema_id``,
    ``{prefix}error`` and one column ``{prefix}{field}`` per reader field (a bare
    primitive reader gives ``{prefix}value``). Errors, first that applies:
    short_frame, bad_magic, unknown_schema, incompatible_schema, bad_payload.
    Null bytes give null fields and a null error.
    """
    b = F.col(col)
    sid, err, pos, pay = f"{prefix}schema_id", f"{prefix}error", f"__{prefix}pos", f"__{prefix}payload"
    lay, deep = f"__{prefix}layout", f"__{prefix}deep"
    compatible = {i: w for i, w in writers.items() if resolves(w, reader)}
    incompatible_ids = [i for i in writers if i not in compatible]
    status = B.frame_status(b, list(writers))
    if unknown_ids_error != "unknown_schema":
        status = F.when(status == F.lit("unknown_schema"), F.lit(unknown_ids_error)).otherwise(status)
    if incompatible_ids:
        status = F.when(status.isNull() & B.frame_schema_id(b).isin(incompatible_ids), F.lit(incompatible)).otherwise(status)
    ids, layouts, flat = _layouts(compatible, reader)
    layout = F.lit(None).cast("int")
    for k, members in ids.items():
        layout = F.when(B.frame_schema_id(b).isin(members), F.lit(k)).otherwise(layout)
    df = df.withColumns({
        sid: B.frame_schema_id(b),
        err: status,
        pay: B.frame_payload(b),
        pos: F.lit(1),
        lay: layout,
    })
    others = {k: w for k, w in layouts.items() if k not in flat}
    if others:
        asks = F.col(err).isNull() & F.col(lay).isin(list(others))
        df = df.withColumn(deep, decode_rows(F.when(asks, F.col(pay)), F.col(lay), {k: _as_record(w) for k, w in others.items()}, _as_record(reader)))
        df = df.withColumn(err, F.when(asks & F.col(pay).isNotNull() & ~F.col(deep)["ok"], F.lit(BAD_PAYLOAD)).otherwise(F.col(err)))
    # Field programs of each layout, run step by step.
    programs = {k: _program(layouts[k]) for k in flat}
    steps = max((len(p) for p in programs.values()), default=0)
    for j in range(steps):
        df = _run_step(df, j, programs, lay, err, pos, pay, prefix, windows_ready=j > 0, last=j + 1 == steps)
    # Reader projection.
    out = {}
    for rf in _fields_of(reader):
        target = spark_type(rf.type)
        expr = None
        for i, w in layouts.items():
            wf = next((f for f in _fields_of(w) if f.name == rf.name), None)
            if i in others:
                v = F.col(deep)["row"][rf.name]
            elif wf is not None:
                v = F.col(_wcol(prefix, i, wf.name)).cast(target)
            elif rf.has_default and rf.default is not None:
                v = F.lit(rf.default).cast(target)
            else:
                v = F.lit(None).cast(target)
            cond = F.col(lay) == F.lit(i)
            expr = F.when(cond, v) if expr is None else expr.when(cond, v)
        if expr is None:
            expr = F.lit(None).cast(target)
        out[f"{prefix}{rf.name}"] = fence(F.when(F.col(err).isNull() & b.isNotNull(), expr).cast(target))
    out[err] = fence(F.col(err))
    df = df.withColumns(out)
    scratch = [c for c in df.columns if c.startswith(f"__{prefix}")]
    return df.drop(*scratch)


def _wcol(prefix: str, wid: int, name: str) -> str:
    return f"__{prefix}w{wid}_{name}"


def _program(writer) -> list[tuple[str, object]]:
    """Flatten a writer into read steps: (field name, type); a union field
    becomes an index step followed by a branch step."""
    steps = []
    for f in _fields_of(writer):
        if isinstance(f.type, Union):
            steps.append((f.name, ("index", f.type)))
            steps.append((f.name, ("branch", f.type)))
        elif isinstance(f.type, Primitive):
            steps.append((f.name, ("plain", f.type)))
        else:
            raise NotImplementedError(f"field {f.name}: nested Avro types are not supported")
    return steps


def _windows_at(payload: Column, pos: Column, live: Column, names: tuple[str, str, str], longs: bool) -> dict:
    """The byte windows and the bytes left at ``pos``, as columns to add; the
    second window only when a 64-bit field may need it."""
    win0, win1 = B.varint_windows(payload, pos)
    w0, w1, avail = names
    cols = {w0: F.when(live, win0), avail: F.octet_length(payload) - pos + F.lit(1)}
    if longs:
        cols[w1] = F.when(live, win1)
    return cols


def _has_longs(programs) -> bool:
    for prog in programs.values():
        for _, (kind, t) in prog:
            names = [b.name for b in t.branches] if isinstance(t, Union) else [t.name]
            if "long" in names:
                return True
    return False


def _run_step(df, j, programs, lay, err, pos, pay, prefix, windows_ready: bool = False, last: bool = True) -> DataFrame:
    payload, p = F.col(pay), F.col(pos)
    w0, w1, avail = f"__{prefix}w0", f"__{prefix}w1", f"__{prefix}avail"
    ir, il, lr, ll = f"__{prefix}ir", f"__{prefix}il", f"__{prefix}lr", f"__{prefix}ll"
    live = F.col(err).isNull() & payload.isNotNull()
    # The bytes at the position, then the varint there, each as its own
    # projection so that later expressions refer to columns, not subtrees.
    kinds = set()
    for prog in programs.values():
        if j < len(prog):
            _, (kind, t) = prog[j]
            names = [b.name for b in t.branches] if isinstance(t, Union) and kind == "branch" else [t.name if kind == "plain" else "int"]
            kinds.update("long" if n == "long" else "int" for n in names if n not in ("null", "boolean"))
    if not windows_ready:
        df = df.withColumns(_windows_at(payload, p, live, (w0, w1, avail), _has_longs(programs)))
    second = {}
    if "int" in kinds:
        vi = B.read_varint(F.col(w0), None, F.col(avail), _INT_MAX)
        second.update({ir: vi[0], il: vi[1]})
    if "long" in kinds:
        vl = B.read_varint(F.col(w0), F.col(w1), F.col(avail), _LEN_MAX)
        second.update({lr: vl[0], ll: vl[1]})
    if second:
        df = df.withColumns(second)
    vi, vl = (F.col(ir), F.col(il)), (F.col(lr), F.col(ll))
    new_pos = None
    fail = None
    values = {}
    for wid, prog in programs.items():
        if j >= len(prog):
            continue
        name, (kind, t) = prog[j]
        mine = (F.col(lay) == F.lit(wid)) & F.col(err).isNull()
        if kind == "plain":
            v, np_, failed = _read_primitive(t.name, payload, p, vi, vl)
            values[_wcol(prefix, wid, name)] = F.when(mine & ~failed, v)
        elif kind == "index":
            idx = B.zigzag_int(vi[0])
            failed = vi[1].isNull() | (idx < F.lit(0)) | (idx >= F.lit(len(t.branches)))
            np_ = p + vi[1]
            values[_wcol(prefix, wid, name) + "__idx"] = F.when(mine & ~failed, idx)
        else:
            idx = F.col(_wcol(prefix, wid, name) + "__idx")
            v_expr, np_, failed = None, p, F.lit(False)
            for k, bt in enumerate(t.branches):
                if _is_null(bt):
                    continue
                bv, bpos, bfail = _read_primitive(bt.name, payload, p, vi, vl)
                hit = idx == F.lit(k)
                v_expr = F.when(hit, bv) if v_expr is None else v_expr.when(hit, bv)
                np_ = F.when(hit, bpos).otherwise(np_)
                failed = F.when(hit, bfail).otherwise(failed)
            values[_wcol(prefix, wid, name)] = F.when(mine & ~failed, v_expr) if v_expr is not None else F.lit(None)
        cond = F.col(lay) == F.lit(wid)
        new_pos = F.when(cond, np_) if new_pos is None else new_pos.when(cond, np_)
        fail = F.when(cond, failed) if fail is None else fail.when(cond, failed)
    cols = dict(values)
    if new_pos is not None:
        next_pos = F.when(F.col(err).isNull(), new_pos.otherwise(p)).otherwise(p)
        next_err = F.when(F.col(err).isNull() & F.coalesce(fail, F.lit(False)), F.lit(BAD_PAYLOAD)).otherwise(F.col(err))
        cols[pos] = next_pos
        cols[err] = next_err
        if not last:
            # The next step's windows, read at the new position in this same
            # projection, which saves one projection per field.
            cols.update(_windows_at(payload, next_pos, next_err.isNull() & payload.isNotNull(), (w0, w1, avail), _has_longs(programs)))
    return df.withColumns(cols)


# --------------------------------------------------------------------------
# Encoding
# --------------------------------------------------------------------------


def _zigzag_varint(n: int) -> bytes:
    """Varint bytes of a small constant (a union branch index)."""
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if z >> 7:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def _built_in(t) -> bool:
    """Whether built-in functions can write values of type ``t``."""
    return isinstance(t, Primitive) and not t.logical and t.name not in ("float", "double")


def encode_field(value: Column, t) -> Column:
    """Avro binary of one field value of type ``t`` (null in a non-null type
    gives null, which the caller reports). Types that built-in functions can't
    write are written in Arrow batches."""
    if isinstance(t, Union):
        null_idx = next((k for k, b in enumerate(t.branches) if _is_null(b)), None)
        others = [(k, b) for k, b in enumerate(t.branches) if not _is_null(b)]
        if len(others) != 1 or not _built_in(others[0][1]):
            written = encode_rows(value, t)
            return written if null_idx is None else F.coalesce(written, F.lit(bytearray(_zigzag_varint(null_idx))))
        k, bt = others[0]
        some = F.concat(F.lit(bytearray(_zigzag_varint(k))), encode_field(value, bt))
        if null_idx is None:
            return some
        return F.when(value.isNull(), F.lit(bytearray(_zigzag_varint(null_idx)))).otherwise(some)
    if not _built_in(t):
        return encode_rows(value, t)
    name = t.name
    if name == "null":
        return F.lit(bytearray())
    if name == "int":
        return B.avro_int_bytes(value, 5)
    if name == "long":
        return B.avro_int_bytes(value, 10)
    if name == "string":
        return B.avro_string_bytes(value.cast("string"))
    if name == "bytes":
        return F.concat(B.avro_int_bytes(F.octet_length(value), 5), value)
    return F.when(value, F.lit(bytearray(b"\x01"))).when(~value, F.lit(bytearray(b"\x00")))


def encode_avro(values: dict[str, Column], schema, schema_id: int) -> tuple[Column, Column]:
    """Framed Avro bytes of a record (or bare primitive) under ``schema_id``,
    as one expression. ``values`` maps field names to Columns. Returns
    ``(bytes, null_field)``: bytes are null and ``null_field`` true when a
    non-null field holds null. Prefer ``with_avro`` for wide records."""
    parts = [B.header_lit(schema_id)]
    nulls = []
    for f in _fields_of(schema):
        v = values[f.name]
        parts.append(encode_field(v, f.type))
        if not _nullable(f.type):
            nulls.append(v.isNull())
    any_null = F.lit(False)
    for n in nulls:
        any_null = any_null | n
    return F.when(~any_null, F.concat(*parts)), any_null


def _nullable(t) -> bool:
    return _is_null(t) or (isinstance(t, Union) and any(_is_null(b) for b in t.branches))


def with_avro(df: DataFrame, out: str, values: dict[str, Column], schema, schema_id: int) -> DataFrame:
    """Add ``out``: framed Avro bytes of a record under ``schema_id``, and
    ``{out}_null_field``: true when a non-null field holds null (``out`` is
    then null).

    Encoding runs as staged projections (field values, then their varint
    bytes, then the concatenation), so each generated expression stays small
    whatever the number of fields.
    """
    fields = _fields_of(schema)
    tmp = {f.name: f"__{out}_v_{f.name}" for f in fields}
    df = df.withColumns({tmp[f.name]: values[f.name] for f in fields})
    staged = {}
    for f in fields:
        staged[f"__{out}_e_{f.name}"] = encode_field(F.col(tmp[f.name]), f.type)
    df = df.withColumns(staged)
    any_null = F.lit(False)
    for f in fields:
        if not _nullable(f.type):
            any_null = any_null | F.col(tmp[f.name]).isNull()
    df = df.withColumn(f"{out}_null_field", any_null)
    body = F.concat(B.header_lit(schema_id), *[F.col(f"__{out}_e_{f.name}") for f in fields])
    df = df.withColumn(out, F.when(~F.col(f"{out}_null_field"), body))
    return df.drop(*tmp.values(), *staged.keys())

"""Plain-Python versions of the decoders, written record by record from the
wire format and binding rules, to check the Spark expressions against."""

from __future__ import annotations

import json
import re

INT_LIMITS = (-(2**31), 2**31 - 1)


def frame(b: bytes | None, known: set[int]):
    """(schema_id, payload, error) of framed bytes."""
    if b is None:
        return None, None, None
    sid = int.from_bytes(b[1:5], "big", signed=True) if len(b) >= 5 else None
    if len(b) < 5:
        return sid, None, "short_frame"
    if b[0] != 0:
        return sid, None, "bad_magic"
    if sid not in known:
        return sid, None, "unknown_schema"
    return sid, b[5:], None


def _varint(buf: bytes, pos: int, max_bytes: int):
    value, shift = 0, 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            return None
        byte = buf[pos + i]
        value |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            return value, pos + i + 1
    return None


def _zz32(u: int) -> int:
    u &= 0xFFFFFFFF
    v = (u >> 1) ^ -(u & 1)
    return v


def _zz64(u: int) -> int:
    u &= (1 << 64) - 1
    return (u >> 1) ^ -(u & 1)


class Bad(Exception):
    pass


def _read(t, buf: bytes, pos: int):
    if isinstance(t, list):
        r = _varint(buf, pos, 5)
        if r is None:
            raise Bad
        idx = _zz32(r[0])
        if not 0 <= idx < len(t):
            raise Bad
        return _read(t[idx], buf, r[1])
    if t == "null":
        return None, pos
    if t == "boolean":
        if pos >= len(buf):
            raise Bad
        return buf[pos] == 1, pos + 1
    if t == "int":
        r = _varint(buf, pos, 5)
        if r is None:
            raise Bad
        return _zz32(r[0]), r[1]
    if t == "long":
        r = _varint(buf, pos, 10)
        if r is None:
            raise Bad
        return _zz64(r[0]), r[1]
    if t in ("string", "bytes"):
        r = _varint(buf, pos, 10)
        if r is None:
            raise Bad
        n, start = _zz64(r[0]), r[1]
        if n < 0 or start + n > len(buf):
            raise Bad
        raw = buf[start:start + n]
        return (raw.decode("utf-8", "replace") if t == "string" else raw), start + n
    raise NotImplementedError(t)


def simple_type(node):
    """A schema node reduced to a primitive name or a list of branch names."""
    if isinstance(node, str):
        return node
    if isinstance(node, list):
        return [simple_type(x) for x in node]
    if isinstance(node, dict) and node.get("type") in ("record", "error"):
        return [(f["name"], simple_type(f["type"]), "default" in f, f.get("default")) for f in node["fields"]]
    return simple_type(node["type"])


def decode_record(payload: bytes, fields):
    """Dict of a writer record's fields; raises Bad."""
    out, pos = {}, 0
    for name, t, _, _ in fields:
        out[name], pos = _read(t, payload, pos)
    return out


def decode_avro(b, writers: dict, reader_fields):
    """(schema_id, values dict or None, error) under the contract's rules."""
    sid, payload, err = frame(b, set(writers))
    if b is None or err:
        return sid, None, err
    wf = writers[sid]
    if isinstance(wf, str):
        wf = [("value", wf, False, None)]
    names = {f[0] for f in wf}
    for name, t, has_default, _ in reader_fields:
        if name not in names and not has_default:
            return sid, None, "incompatible_schema"
    try:
        rec = decode_record(payload, wf)
    except Bad:
        return sid, None, "bad_payload"
    return sid, {f[0]: rec.get(f[0], f[3]) for f in reader_fields}, None


class _Dup(dict):
    pass


def _pairs(pairs):
    d = _Dup()
    for k, v in pairs:
        d[k] = v
    d.keys_in_order = [k for k, _ in pairs]
    return d


def _no_constants(name):
    raise ValueError(name)


def parse_json(text):
    """(ok, value) with the last of repeated names winning."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def _as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        r = v
    elif isinstance(v, float):
        r = int(v)
    elif isinstance(v, str):
        if not re.fullmatch(r"[+-]?[0-9]+", v):
            return None
        r = int(v)
    else:
        return None
    return r if INT_LIMITS[0] <= r <= INT_LIMITS[1] else None


def _as_name(v):
    if v is None or isinstance(v, str):
        return True, v
    if isinstance(v, bool):
        return True, "true" if v else "false"
    if isinstance(v, (int, float)):
        return True, json.dumps(v)
    return False, None


def bind(text, *, allow_extra: bool, names_default=""):
    """((first_name, last_name, customer_id) or None, error) where error is
    'malformed', 'not_object' or 'bad_field'."""
    ok, v = parse_json(text)
    if not ok:
        return None, "malformed"
    if not isinstance(v, dict):
        return None, "not_object"
    out = []
    for name in ("first_name", "last_name"):
        if name not in v:
            out.append(names_default)
            continue
        good, s = _as_name(v[name])
        if not good:
            return None, "bad_field"
        out.append(s)
    if "customer_id" not in v or v["customer_id"] is None:
        out.append(None)
    else:
        i = _as_int(v["customer_id"])
        if i is None:
            return None, "bad_field"
        out.append(i)
    if not allow_extra and set(v) - {"first_name", "last_name", "customer_id"}:
        return None, "bad_field"
    return tuple(out), None


def violations(text):
    ok, v = parse_json(text)
    if not ok:
        return ["malformed"]
    if not isinstance(v, dict):
        return ["not_object"]
    out = set()
    for name, kind in (("first_name", "string"), ("last_name", "string"), ("customer_id", "integer")):
        if name not in v:
            out.add(f"missing:{name}")
            continue
        x = v[name]
        if kind == "string":
            right = isinstance(x, str)
        else:
            right = (isinstance(x, int) and not isinstance(x, bool)) or (isinstance(x, float) and x == int(x))
        if not right:
            out.add(f"wrong_type:{name}")
    for k in v:
        if k not in ("first_name", "last_name", "customer_id"):
            out.add(f"extra:{k}")
    return sorted(out)


def murmur2(data: bytes) -> int:
    """The producer partitioner's murmur2, one byte at a time."""
    m, r = 0x5BD1E995, 24
    length = len(data)
    h = (0x9747B28C ^ length) & 0xFFFFFFFF
    for i in range(length // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & 0xFFFFFFFF
        k ^= k >> r
        k = (k * m) & 0xFFFFFFFF
        h = (h * m) & 0xFFFFFFFF
        h ^= k
    tail = length % 4
    base = length - tail
    if tail == 3:
        h ^= data[base + 2] << 16
    if tail >= 2:
        h ^= data[base + 1] << 8
    if tail >= 1:
        h ^= data[base]
        h = (h * m) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * m) & 0xFFFFFFFF
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def avro_text_escape(s: str) -> str:
    out = []
    short = {"\\": "\\\\", '"': '\\"', "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    for ch in s:
        c = ord(ch)
        if ch in short:
            out.append(short[ch])
        elif c <= 0x1F or 0x7F <= c <= 0x9F or 0x2000 <= c <= 0x20FF:
            out.append("\\u%04X" % c)
        else:
            out.append(ch)
    return "".join(out)


def json_escape(s: str) -> str:
    out = []
    short = {"\\": "\\\\", '"': '\\"', "\b": "\\b", "\f": "\\f", "\n": "\\n", "\r": "\\r", "\t": "\\t"}
    for ch in s:
        if ch in short:
            out.append(short[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return "".join(out)

"""Byte-level Column expressions: frame headers, varints and zigzag integers.

Everything here builds plain Spark Column expressions, so the work runs inside
the JVM and whole-stage code generation; no Python touches a row.

A framed record is: byte 0 the magic byte 0x00, bytes 1-4 a big-endian signed
32-bit schema id, then the payload (one Avro binary datum or UTF-8 JSON text).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of bytes read into one 64-bit window; 7 bytes (56 bits) stay positive.
_WINDOW = 7
_PAD = bytes(_WINDOW)

FRAME_HEADER_LEN = 5
MAGIC_BYTE = 0


def frame_header(schema_id: int) -> bytes:
    """The 5-byte header that precedes a payload written under ``schema_id``."""
    return bytes([MAGIC_BYTE]) + int(schema_id).to_bytes(4, "big", signed=True)


def header_lit(schema_id: int) -> Column:
    """The frame header of ``schema_id`` as a binary literal."""
    return F.lit(bytearray(frame_header(schema_id)))


def byte_at(b: Column, pos: int | Column) -> Column:
    """Unsigned value (0-255) of the byte at 1-based ``pos``; null past the end."""
    one = F.substring(b, pos, 1) if isinstance(pos, int) else _substr(b, pos, F.lit(1))
    return F.when(F.octet_length(one) == 1, F.conv(F.hex(one), 16, 10).cast("int"))


def _substr(b: Column, pos: Column, length: Column) -> Column:
    """``substring`` with Column position and length (works on binary)."""
    return F.substring(b, pos, length)


def frame_magic(b: Column) -> Column:
    """Byte 0 as 0-255, null for null or empty bytes."""
    return byte_at(b, 1)


def frame_schema_id(b: Column) -> Column:
    """Bytes 1-4 as a big-endian signed 32-bit id; null under 5 bytes."""
    u = F.conv(F.hex(F.substring(b, 2, 4)), 16, 10).cast("long")
    signed = F.when(u >= F.lit(2**31), u - F.lit(2**32)).otherwise(u)
    return F.when(F.octet_length(b) >= FRAME_HEADER_LEN, signed.cast("int"))


def frame_payload(b: Column) -> Column:
    """Bytes from position 5 (0-based) on; null under 5 bytes."""
    return F.when(
        F.octet_length(b) >= FRAME_HEADER_LEN,
        F.substring(b, FRAME_HEADER_LEN + 1, 2**31 - 1),
    )


def frame_status(b: Column, known_ids: list[int]) -> Column:
    """First framing problem of non-null bytes: short_frame, bad_magic,
    unknown_schema (id not in ``known_ids``); null when the frame is usable."""
    ids = [int(i) for i in known_ids]
    known = frame_schema_id(b).isin(ids) if ids else F.lit(False)
    return (
        F.when(b.isNull(), F.lit(None).cast("string"))
        .when(F.octet_length(b) < FRAME_HEADER_LEN, F.lit("short_frame"))
        .when(frame_magic(b) != MAGIC_BYTE, F.lit("bad_magic"))
        .when(~known, F.lit("unknown_schema"))
    )


# --------------------------------------------------------------------------
# Varint reading
# --------------------------------------------------------------------------


def _window(b: Column, pos: Column, k: int) -> Column:
    """Bytes ``pos + 7k .. pos + 7k + 6`` as a 56-bit big-endian long, padded
    with zero bytes past the end so that byte offsets inside it are constants."""
    chunk = F.substring(F.concat(_substr(b, pos + F.lit(_WINDOW * k), F.lit(_WINDOW)), F.lit(bytearray(_PAD))), 1, _WINDOW)
    return F.conv(F.hex(chunk), 16, 10).cast("long")


def varint_windows(b: Column, pos: Column) -> tuple[Column, Column]:
    """The two 7-byte windows at ``pos`` that a varint of up to 10 bytes spans."""
    return _window(b, pos, 0), _window(b, pos, 1)


def _stop_mask(nbytes: int) -> int:
    """Bit 7 of each of the first ``nbytes`` bytes of a window."""
    return sum(0x80 << (8 * (_WINDOW - 1 - i)) for i in range(nbytes))


def _first_stop_in(w: Column, nbytes: int) -> Column:
    """1-based index of the first byte among the first ``nbytes`` of window
    ``w`` whose continuation bit is clear; null when there is none. The clear
    bits sit 8 apart, so ``log2`` of the mask finds the highest one exactly."""
    nc = F.bitwise_not(w).bitwiseAND(F.lit(_stop_mask(nbytes)))
    top = F.floor(F.log2(nc)).cast("int")
    return F.when(nc != F.lit(0), F.lit(_WINDOW) - F.floor((top - F.lit(7)) / F.lit(8)).cast("int"))


def read_varint(w0: Column, w1: Column, avail: Column, max_bytes: int) -> tuple[Column, Column]:
    """Decode a base-128 varint from the windows at its position.

    ``w0``/``w1`` come from ``varint_windows`` and ``avail`` is the number of
    bytes left from the position. Returns ``(value, length)``: the raw unsigned
    value as a long (bits past 64 wrap, as in the Java reader) and the byte
    length, null when the varint does not end within ``max_bytes`` or runs
    past the end of the bytes.
    """
    first = _first_stop_in(w0, min(max_bytes, _WINDOW))
    if max_bytes > _WINDOW:
        second = _first_stop_in(w1, max_bytes - _WINDOW) + F.lit(_WINDOW)
        length = F.coalesce(first, second)
    else:
        length = first
    length = F.when(length <= avail, length)
    # Keep the varint's own bytes (zero the rest), then gather the 7-bit groups.
    keep0 = F.least(length, F.lit(_WINDOW))
    m0 = F.call_function("shiftleft", F.lit(-1).cast("long"), F.lit(8) * (F.lit(_WINDOW) - keep0)).bitwiseAND(F.lit((1 << 56) - 1))
    v0 = w0.bitwiseAND(m0)
    value = F.lit(0).cast("long")
    for i in range(min(max_bytes, _WINDOW)):
        group = F.shiftright(v0, 8 * (_WINDOW - 1 - i)).bitwiseAND(F.lit(0x7F))
        value = value.bitwiseOR(F.shiftleft(group, 7 * i))
    if max_bytes > _WINDOW:
        keep1 = F.greatest(length - F.lit(_WINDOW), F.lit(0))
        m1 = F.call_function("shiftleft", F.lit(-1).cast("long"), F.lit(8) * (F.lit(_WINDOW) - keep1)).bitwiseAND(F.lit((1 << 56) - 1))
        v1 = w1.bitwiseAND(F.when(keep1 > 0, m1).otherwise(F.lit(0).cast("long")))
        for i in range(max_bytes - _WINDOW):
            group = F.shiftright(v1, 8 * (_WINDOW - 1 - i)).bitwiseAND(F.lit(0x7F))
            value = value.bitwiseOR(F.shiftleft(group, 7 * (i + _WINDOW)))
    return value, length


def zigzag_int(raw: Column) -> Column:
    """Zigzag-decode the low 32 bits of ``raw`` into a signed int."""
    u = raw.bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftright(u, 1).bitwiseXOR(-(u.bitwiseAND(F.lit(1)))).cast("int")


def zigzag_long(raw: Column) -> Column:
    """Zigzag-decode a 64-bit varint value into a signed long."""
    return F.shiftrightunsigned(raw, 1).bitwiseXOR(-(raw.bitwiseAND(F.lit(1))))


# --------------------------------------------------------------------------
# Varint writing
# --------------------------------------------------------------------------


def zigzag_encode(n: Column) -> Column:
    """Zigzag-encode a (32- or 64-bit) integer into a non-negative long."""
    v = n.cast("long")
    return F.shiftleft(v, 1).bitwiseXOR(F.shiftright(v, 63))


def varint_bytes(z: Column, max_bytes: int = 10) -> Column:
    """Base-128 varint bytes of the non-negative ``z`` (at most ``max_bytes``)."""
    if max_bytes <= _WINDOW:
        return _short_varint_bytes(z, max_bytes)
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != F.lit(0) if i + 1 < max_bytes else F.lit(False)
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        h = F.lpad(F.hex(byte), 2, "0")
        parts.append(h if i == 0 else F.when(rest != F.lit(0), h))
    return F.unhex(F.concat_ws("", *parts))


def _short_varint_bytes(z: Column, max_bytes: int) -> Column:
    """Varint of up to 7 bytes: each byte as two hex digits, the bytes past
    the last one dropped, then one ``unhex``."""
    z = z.cast("long")
    parts = []
    for i in range(max_bytes):
        rest = F.shiftright(z, 7 * i)
        more = F.shiftright(z, 7 * (i + 1)) != F.lit(0) if i + 1 < max_bytes else F.lit(False)
        byte = rest.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        h = F.lpad(F.hex(byte), 2, "0")
        parts.append(h if i == 0 else F.when(rest != F.lit(0), h))
    return F.unhex(F.concat_ws("", *parts))


def avro_int_bytes(n: Column, max_bytes: int = 10) -> Column:
    """Avro encoding of an int or long: zigzag then varint (an int needs at
    most 5 bytes, a long 10)."""
    return varint_bytes(zigzag_encode(n), max_bytes)


def avro_string_bytes(s: Column) -> Column:
    """Avro encoding of a string: varint byte length, then the UTF-8 bytes."""
    utf8 = s.cast("binary")
    return F.concat(avro_int_bytes(F.octet_length(utf8), 5), utf8)


def utf8_text(b: Column) -> Column:
    """Bytes read as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(b.cast("string"))

"""Text renderings of decoded records, as printed and logged lines show them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the Avro record text form writes as \uXXXX (after the short escapes):
# the C0 controls, DEL and the C1 controls, and the block U+2000-U+20FF.
_UNICODE_ESCAPED = "[\\u0000-\\u001F\\u007F-\\u009F\\u2000-\\u20FF]"

# Short escapes of the Avro record text form, backslash first.
_SHORT_ESCAPES = [
    ("\\", "\\\\"),
    ('"', '\\"'),
    ("\b", "\\b"),
    ("\f", "\\f"),
    ("\n", "\\n"),
    ("\r", "\\r"),
    ("\t", "\\t"),
]


def escape_avro_string(s: Column) -> Column:
    """Escape text as the Avro record text form does inside double quotes."""
    out = s
    for raw, esc in _SHORT_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    slow = F.array_join(
        F.transform(
            F.split(out, ""),
            lambda c: F.when(
                c.rlike(_UNICODE_ESCAPED),
                F.concat(F.lit("\\u"), F.lpad(F.hex(F.ascii(c)), 4, "0")),
            ).otherwise(c),
        ),
        "",
    )
    return F.when(out.rlike(_UNICODE_ESCAPED), slow).otherwise(out)


def avro_record_text(fields: list[tuple[str, Column, bool]]) -> Column:
    """``{"a": "x", "n": 7}``: a space after each colon and comma, strings
    quoted and escaped, numbers in decimal, null as ``null``.

    ``fields`` lists (name, value, is_string) in reader order.
    """
    parts = [F.lit("{")]
    for i, (name, value, is_string) in enumerate(fields):
        if i:
            parts.append(F.lit(", "))
        parts.append(F.lit(f'"{name}": '))
        if is_string:
            shown = F.concat(F.lit('"'), escape_avro_string(value), F.lit('"'))
        else:
            shown = value.cast("string")
        parts.append(F.coalesce(shown, F.lit("null")))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def json_msg_text(first_name: Column, last_name: Column, customer_id: Column) -> Column:
    """``JsonMsg[firstName=A,lastName=B,customerId=7]``: fields raw, ``<null>``
    for null."""
    def show(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit("<null>"))

    return F.concat(
        F.lit("JsonMsg[firstName="), show(first_name),
        F.lit(",lastName="), show(last_name),
        F.lit(",customerId="), show(customer_id),
        F.lit("]"),
    )


def compact_json(fields: dict[str, Column], keep_nulls: bool = False) -> Column:
    """Compact JSON object of ``fields`` in the given order, no white space.

    Quote and backslash get a backslash; controls below U+0020 become \\b, \\f,
    \\n, \\r, \\t or \\u00XX; all other characters are written raw. Null fields
    are omitted unless ``keep_nulls``.
    """
    opts = {} if not keep_nulls else {"ignoreNullFields": "false"}
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]), opts)


def utc_timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    day = F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))
    sod = secs - F.floor(secs / F.lit(86400)) * F.lit(86400)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        day.cast("string"),
        F.floor(sod / 3600).cast("int"),
        F.floor((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
        frac.cast("long"),
    )


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_minute(ts: Column) -> Column:
    """Start of the UTC minute holding ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(60_000_000)))

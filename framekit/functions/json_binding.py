"""Binding JSON text to a flat record, and checking it against a JSON Schema.

Binding follows how a generated record class reads a body: a name that is
absent takes its declared default, an explicit null stays null, an absent
integer is null, numbers and booleans given for a name become their JSON
text, and an integer field accepts whole numbers, numbers truncated toward
zero and decimal-integer text as long as the result fits 32 bits. A repeated
field name takes its last value.

All of it is built from ``from_json`` with variant-typed fields,
``json_object_keys`` and ``try_parse_json``: three JVM-side parses per row,
no Python.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fence import fence

_INT_TEXT = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class JsonField:
    name: str
    kind: str  # "string" or "integer"
    default: object = None  # default usable by the record class, else None
    has_default: bool = False


@dataclass(frozen=True)
class JsonRecordSchema:
    fields: tuple
    required: tuple
    additional: bool

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


def parse_json_schema(text: str) -> JsonRecordSchema:
    """Read the object properties, requirements and extras rule of a JSON Schema.

    A default whose JSON type does not match its property (an integer whose
    default is ``""``) cannot be bound and is ignored.
    """
    node = json.loads(text)
    fields = []
    for name, prop in (node.get("properties") or {}).items():
        kind = prop.get("type", "string")
        has = "default" in prop
        default = prop.get("default")
        usable = has and (
            (kind == "string" and isinstance(default, str))
            or (kind == "integer" and isinstance(default, int) and not isinstance(default, bool))
        )
        fields.append(JsonField(name, kind, default if usable else None, usable))
    return JsonRecordSchema(tuple(fields), tuple(node.get("required") or ()), node.get("additionalProperties", True) is not False)


def _parsed(text: Column, schema: JsonRecordSchema) -> Column:
    ddl = ", ".join(f"`{f.name}` variant" for f in schema.fields)
    return F.from_json(text, ddl)


def _kind(v: Column, present: Column) -> Column:
    """Variant type family: absent, null, string, integer, decimal, double,
    boolean, object, array. Only an object with a repeated key (or an array that
    holds one) is ``present`` and yet has no variant."""
    s = F.schema_of_variant(v)
    return (
        F.when(~present, F.lit("absent"))
        .when(v.isNull(), F.lit("object"))
        .when(s == F.lit("VOID"), F.lit("null"))
        .when(s == F.lit("STRING"), F.lit("string"))
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(s.startswith("DECIMAL"), F.lit("decimal"))
        .when(s.isin("DOUBLE", "FLOAT"), F.lit("double"))
        .when(s == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("other"))
    )


def _one_value(text: Column) -> Column:
    """Whether text is exactly one JSON value with only white space around it.

    A JSON reader stops after the first value, so the text is read inside an
    array and inside an object: whatever follows the value breaks one of them.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _corrupt_record string", strict)
    return F.coalesce((F.size(listed) == 1) & held["_corrupt_record"].isNull(), F.lit(False))


def _numbers_as_text(text: Column) -> Column:
    """JSON text with every number in quotes, so that parsing keeps its digits.

    Strings are matched whole, which leaves digits inside them alone. The mark is
    a control character, which valid JSON never holds.
    """
    token = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
    marked = F.regexp_replace(text, F.lit(token), F.lit("$1\x01$2\x01"))
    return F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), F.lit("\x01"), F.lit('"'))


def _number(written: Column) -> tuple[Column, Column]:
    """A JSON number's value truncated toward zero, null beyond 32 bits, and
    whether it has no fractional part. Both are read from its digits, so no
    rounding takes place."""
    part = lambda k: F.regexp_extract(written, r"^(-?)([0-9]+)(?:[.]([0-9]+))?(?:[eE]([+-]?[0-9]+))?\z", k)
    digits = F.concat(part(2), part(3))
    significant = F.ltrim(digits, F.lit("0"))
    power = F.when(part(4) == "", 0).otherwise(
        F.coalesce(part(4).try_cast("int"), F.when(part(4).startswith("-"), -(1 << 31)).otherwise((1 << 31) - 1)))
    places = F.length(part(2)) + power.cast("long") - (F.length(digits) - F.length(significant))  # digits before the point
    few = F.least(F.greatest(places, F.lit(0)), F.lit(11)).cast("int")
    whole = F.when((significant == "") | (places <= 0), 0).when(places <= 10, F.concat(part(1), F.rpad(F.substring(significant, F.lit(1), few), few, "0")).try_cast("int"))
    after = F.when(places <= 0, significant).when(places < F.length(significant), F.substring(significant, places.cast("int") + 1, F.length(significant)))
    return whole, F.coalesce(F.ltrim(after, F.lit("0")) == "", F.lit(True))


def json_shape(text: Column) -> tuple[Column, Column, Column]:
    """(is_json, keys, is_object) of JSON text; keys is null for what isn't an object."""
    is_json = _one_value(text)
    keys = F.when(is_json, F.json_object_keys(text))
    return is_json, keys, keys.isNotNull()


def _staged(df: DataFrame, text: Column, schema: JsonRecordSchema, prefix: str) -> DataFrame:
    """Parse once per row, then classify each field, as separate projections
    so that the parse is not repeated in every branch that reads it."""
    is_json, keys, _ = json_shape(text)
    df = df.withColumns({
        f"{prefix}__v": _parsed(text, schema),
        f"{prefix}__keys": keys,
        f"{prefix}__json": is_json,
    })
    kinds = {}
    for f in schema.fields:
        v, column = F.col(f"{prefix}__v").getField(f.name), F.col(f"{prefix}__keys")
        times = F.coalesce(F.size(column) - F.size(F.array_remove(column, f.name)), F.lit(0))
        # A repeated field keeps an earlier value if the last one has no variant.
        last = F.from_json(text, f"`{f.name}` string").getField(f.name)
        hidden = (times > 1) & last.rlike(r"^[{\[]") & ~v.cast("string").eqNullSafe(last)
        kinds[f"{prefix}__k_{f.name}"] = F.when(hidden, F.lit("object")).otherwise(_kind(v, times > 0))
    return df.withColumns(kinds)


def _scratch(df: DataFrame, prefix: str) -> list[str]:
    return [c for c in df.columns if c.startswith(f"{prefix}__")]


def bind_json(df: DataFrame, text: Column, schema: JsonRecordSchema, *, allow_extra: bool,
              shape_error: tuple[str, str], field_error: str, prefix: str = "") -> DataFrame:
    """Bind JSON text to the schema's fields.

    Adds one column per field, named ``{prefix}{field}`` (null when the error
    is set), and ``{prefix}bind_error``: ``shape_error[0]`` for text that is
    not JSON, ``shape_error[1]`` for JSON that is not an object,
    ``field_error`` for a field that cannot be bound (or an unknown field when
    ``allow_extra`` is False); null otherwise.
    """
    df = _staged(df, text, schema, prefix)
    v, keys = F.col(f"{prefix}__v"), F.col(f"{prefix}__keys")
    quoted = _numbers_as_text(text)
    bad = F.lit(False)
    values = {}
    for f in schema.fields:
        fv = v.getField(f.name)
        k = F.col(f"{prefix}__k_{f.name}")
        # Only rows that hold such a number parse the text again.
        written = F.from_json(quoted, f"`{f.name}` string").getField(f.name)
        if f.kind == "integer":
            as_num = F.when(k == "integer", F.try_variant_get(fv, "$", "int")).otherwise(_number(written)[0])
            txt = fv.cast("string")
            as_text = F.when(txt.rlike(_INT_TEXT), txt.try_cast("int"))
            default = F.lit(f.default).cast("int") if f.has_default else F.lit(None).cast("int")
            val = (
                F.when(k == "absent", default)
                .when(k == "null", F.lit(None).cast("int"))
                .when(k.isin("integer", "decimal", "double"), as_num)
                .when(k == "string", as_text)
            )
            values[f"{prefix}__b_{f.name}"] = val
            val_col = F.col(f"{prefix}__b_{f.name}")
            ok = k.isin("absent", "null") | (k.isin("integer", "decimal", "double", "string") & val_col.isNotNull())
        else:
            default = F.lit(f.default).cast("string") if f.has_default else F.lit(None).cast("string")
            val = (
                F.when(k == "absent", default)
                .when(k == "null", F.lit(None).cast("string"))
                .when(k == "string", fv.cast("string"))
                .when((k == "integer") & (F.to_json(fv) == "0"), written)  # 0 or -0
                .when(k.isin("integer", "boolean"), F.to_json(fv))
                .when(k.isin("decimal", "double"), F.coalesce(written, F.to_json(fv)))
            )
            values[f"{prefix}__b_{f.name}"] = val
            ok = ~k.isin("object", "array", "other")
        bad = bad | ~ok
    if not allow_extra:
        extra = F.size(F.array_except(keys, F.array(*[F.lit(n) for n in schema.names]))) > 0
        bad = bad | extra
    df = df.withColumns(values)
    # ``ok`` above refers to the bound integer columns, so it is evaluated
    # after them, in its own projection.
    error = (
        F.when(~F.col(f"{prefix}__json"), F.lit(shape_error[0]))
        .when(keys.isNull(), F.lit(shape_error[1]))
        .when(bad, F.lit(field_error))
    )
    df = df.withColumn(f"{prefix}bind_error", fence(error))
    out = {f"{prefix}{f.name}": fence(F.when(F.col(f"{prefix}bind_error").isNull(), F.col(f"{prefix}__b_{f.name}"))) for f in schema.fields}
    return df.withColumns(out).drop(*_scratch(df, prefix))


def json_violations(df: DataFrame, text: Column, schema: JsonRecordSchema, prefix: str = "") -> DataFrame:
    """Add ``{prefix}violations``: sorted distinct violations of JSON text
    against the schema: malformed, not_object, missing:F, wrong_type:F,
    extra:F. Null never has the right type; an integer is a number without a
    fractional part."""
    df = _staged(df, text, schema, prefix)
    keys, quoted = F.col(f"{prefix}__keys"), _numbers_as_text(text)
    items = []
    for f in schema.fields:
        k = F.col(f"{prefix}__k_{f.name}")
        if f.kind == "integer":
            written = F.from_json(quoted, f"`{f.name}` string").getField(f.name)
            right = F.when(k.isin("decimal", "double"), _number(written)[1]).otherwise(k == "integer")
        elif f.kind == "string":
            right = k == "string"
        elif f.kind == "boolean":
            right = k == "boolean"
        elif f.kind == "number":
            right = k.isin("integer", "decimal", "double")
        else:
            right = F.lit(True)
        if f.name in schema.required:
            items.append(F.when(k == "absent", F.lit(f"missing:{f.name}")))
        items.append(F.when((k != "absent") & ~right, F.lit(f"wrong_type:{f.name}")))
    base = F.filter(F.array(*items), lambda x: x.isNotNull())
    if not schema.additional:
        extras = F.transform(
            F.array_except(keys, F.array(*[F.lit(n) for n in schema.names])),
            lambda x: F.concat(F.lit("extra:"), x),
        )
        base = F.concat(base, extras)
    found = F.array_sort(F.array_distinct(base))
    result = (
        F.when(~F.col(f"{prefix}__json"), F.array(F.lit("malformed")))
        .when(keys.isNull(), F.array(F.lit("not_object")))
        .otherwise(found)
    )
    df = df.withColumn(f"{prefix}violations", fence(result))
    return df.drop(*_scratch(df, prefix))

"""Avro schema text: parsing, Parsing Canonical Form and reader/writer resolution.

Schemas come from the schema catalog, a small registry table, and are parsed on
the driver while a plan is built. The parsed form drives the Column expressions
of ``functions.avro``; no row data passes through this module.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import types as T

# The Avro primitive type names.
PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Logical types that have a Spark type, by the primitive that carries them.
LOGICAL = {
    ("int", "date"): T.DateType(),
    ("long", "timestamp-millis"): T.TimestampType(),
    ("long", "timestamp-micros"): T.TimestampType(),
}

# Writer-to-reader promotions allowed by Avro schema resolution.
PROMOTIONS = {
    ("int", "long"), ("int", "float"), ("int", "double"),
    ("long", "float"), ("long", "double"), ("float", "double"),
    ("string", "bytes"), ("bytes", "string"),
}


class SchemaError(ValueError):
    """Raised for schema text that is not a valid Avro schema."""


@dataclass(frozen=True)
class Primitive:
    name: str
    logical: str | None = None


@dataclass(frozen=True)
class Union:
    branches: tuple


@dataclass(frozen=True)
class Field:
    name: str
    type: object
    has_default: bool = False
    default: object = None
    aliases: tuple = ()


@dataclass(frozen=True)
class Record:
    fullname: str
    fields: tuple = field(default_factory=tuple)

    def field(self, name: str) -> Field | None:
        for f in self.fields:
            if f.name == name:
                return f
        return None


@dataclass(frozen=True)
class Enum:
    fullname: str
    symbols: tuple


@dataclass(frozen=True)
class Fixed:
    fullname: str
    size: int


@dataclass(frozen=True)
class Array:
    items: object


@dataclass(frozen=True)
class Map:
    values: object


@dataclass(frozen=True)
class Ref:
    """A record used inside itself."""

    fullname: str


def _fullname(name: str, namespace: str | None) -> str:
    if "." in name or not namespace:
        return name
    return f"{namespace}.{name}"


def parse(text: str):
    """Parse Avro schema text into the small model above; raise SchemaError."""
    try:
        node = json.loads(text)
    except (TypeError, ValueError) as exc:
        raise SchemaError(f"not JSON: {exc}") from exc
    return _parse(node, None, {})


def _parse(node, namespace, names):
    if isinstance(node, str):
        if node in PRIMITIVES:
            return Primitive(node)
        full = _fullname(node, namespace)
        if full in names:
            return names[full]
        raise SchemaError(f"unknown type {node!r}")
    if isinstance(node, list):
        branches = tuple(_parse(b, namespace, names) for b in node)
        if any(isinstance(b, Union) for b in branches):
            raise SchemaError("nested union")
        keys = [_branch_key(b) for b in branches]
        if len(set(keys)) != len(keys):
            raise SchemaError("duplicate union branch")
        return Union(branches)
    if not isinstance(node, dict) or "type" not in node:
        raise SchemaError("schema object without type")
    kind = node["type"]
    if isinstance(kind, (dict, list)):
        return _parse(kind, namespace, names)
    if kind in PRIMITIVES:
        logical = node.get("logicalType")
        return Primitive(kind, logical if isinstance(logical, str) and (kind, logical) in LOGICAL else None)
    if kind in ("record", "error", "enum", "fixed"):
        name = node.get("name")
        if not isinstance(name, str) or not name:
            raise SchemaError(f"{kind} without name")
        full = _fullname(name, node.get("namespace", namespace))
    if kind in ("record", "error"):
        names[full] = Ref(full)
        inner_ns = full.rsplit(".", 1)[0] if "." in full else None
        raw_fields = node.get("fields")
        if not isinstance(raw_fields, list):
            raise SchemaError("record without fields")
        fields = []
        seen = set()
        for rf in raw_fields:
            if not isinstance(rf, dict) or not isinstance(rf.get("name"), str) or "type" not in rf:
                raise SchemaError("bad field")
            if rf["name"] in seen:
                raise SchemaError("duplicate field")
            seen.add(rf["name"])
            ftype = _parse(rf["type"], inner_ns, names)
            fields.append(Field(rf["name"], ftype, "default" in rf, rf.get("default"), tuple(rf.get("aliases") or ())))
        rec = Record(full, tuple(fields))
        names[full] = rec
        return rec
    if kind == "enum":
        if not isinstance(node.get("symbols"), list):
            raise SchemaError("enum without symbols")
        names[full] = Enum(full, tuple(node["symbols"]))
        return names[full]
    if kind == "fixed":
        if not isinstance(node.get("size"), int):
            raise SchemaError("fixed without size")
        names[full] = Fixed(full, node["size"])
        return names[full]
    if kind == "array":
        return Array(_parse(node.get("items"), namespace, names))
    if kind == "map":
        return Map(_parse(node.get("values"), namespace, names))
    return _parse(kind, namespace, names)


def _branch_key(t) -> str:
    if isinstance(t, Primitive):
        return t.name
    if isinstance(t, (Record, Enum, Fixed, Ref)):
        return t.fullname
    return type(t).__name__.lower()


def is_valid(text: str) -> bool:
    """True when ``text`` parses as an Avro schema."""
    try:
        parse(text)
        return True
    except SchemaError:
        return False


def canonical_form(text: str, namespace: str | None = None) -> str:
    """Avro Parsing Canonical Form of schema text."""
    node = json.loads(text) if isinstance(text, str) else text
    return _canon(node, namespace, set())


def _canon(node, namespace, seen) -> str:
    if isinstance(node, str):
        if node in PRIMITIVES:
            return json.dumps(node)
        return json.dumps(_fullname(node, namespace))
    if isinstance(node, list):
        return "[" + ",".join(_canon(b, namespace, seen) for b in node) + "]"
    kind = node.get("type")
    if isinstance(kind, (dict, list)):
        return _canon(kind, namespace, seen)
    if kind in PRIMITIVES:
        return json.dumps(kind)
    if kind not in ("record", "error", "enum", "fixed", "array", "map"):
        return _canon(kind, namespace, seen)
    parts = []
    ns = namespace
    if kind in ("record", "error", "enum", "fixed"):
        ns = node.get("namespace", namespace)
        full = _fullname(node["name"], ns)
        if full in seen:
            return json.dumps(full)
        seen.add(full)
        ns = full.rsplit(".", 1)[0] if "." in full else None
        parts.append('"name":' + json.dumps(full, ensure_ascii=False))
    parts.append('"type":' + json.dumps(kind))
    if kind in ("record", "error"):
        fields = []
        for f in node["fields"]:
            fields.append('{"name":' + json.dumps(f["name"], ensure_ascii=False) + ',"type":' + _canon(f["type"], ns, seen) + "}")
        parts.append('"fields":[' + ",".join(fields) + "]")
    if kind == "enum":
        parts.append('"symbols":' + json.dumps(node["symbols"], separators=(",", ":"), ensure_ascii=False))
    if kind == "array":
        parts.append('"items":' + _canon(node["items"], ns, seen))
    if kind == "map":
        parts.append('"values":' + _canon(node["values"], ns, seen))
    if kind == "fixed":
        parts.append('"size":' + str(int(node["size"])))
    return "{" + ",".join(parts) + "}"


def resolves(writer, reader) -> bool:
    """True when data written with ``writer`` can be read as ``reader``."""
    if isinstance(writer, Union):
        return all(resolves(b, reader) for b in writer.branches)
    if isinstance(reader, Union):
        return any(resolves(writer, b) for b in reader.branches if not isinstance(b, Union))
    if isinstance(writer, Primitive) and isinstance(reader, Primitive):
        return writer.name == reader.name or (writer.name, reader.name) in PROMOTIONS
    if isinstance(writer, Record) and isinstance(reader, Record):
        for rf in reader.fields:
            wf = writer.field(rf.name)
            if wf is None:
                if not rf.has_default:
                    return False
            elif not resolves(wf.type, rf.type):
                return False
        return True
    if isinstance(writer, Enum) and isinstance(reader, Enum):
        return set(writer.symbols) <= set(reader.symbols)
    if isinstance(writer, Fixed) and isinstance(reader, Fixed):
        return writer.size == reader.size
    if isinstance(writer, Array) and isinstance(reader, Array):
        return resolves(writer.items, reader.items)
    if isinstance(writer, Map) and isinstance(reader, Map):
        return resolves(writer.values, reader.values)
    # Inside a record, a further use of it resolves as the record itself does.
    return isinstance(writer, (Ref, Record)) and isinstance(reader, (Ref, Record)) and writer.fullname == reader.fullname


def some_branches(t: Union) -> list:
    """The branches of a union other than null."""
    return [b for b in t.branches if b != Primitive("null")]


def spark_type(t) -> T.DataType:
    """Spark type of an Avro type. A union of several types is a struct with a
    field member0, member1, ... for each, of which one is filled."""
    if isinstance(t, Union):
        some = [spark_type(b) for b in some_branches(t)]
        return some[0] if len(some) == 1 else T.StructType([T.StructField(f"member{k}", b) for k, b in enumerate(some)])
    if isinstance(t, Record):
        return T.StructType([T.StructField(f.name, spark_type(f.type)) for f in t.fields])
    if isinstance(t, Array):
        return T.ArrayType(spark_type(t.items))
    if isinstance(t, Map):
        return T.MapType(T.StringType(), spark_type(t.values))
    if isinstance(t, Ref):
        raise NotImplementedError(f"{t.fullname} holds itself, which no Spark type can")
    if isinstance(t, (Enum, Fixed)):
        return T.StringType() if isinstance(t, Enum) else T.BinaryType()
    return LOGICAL.get((t.name, t.logical)) or {
        "null": T.StringType(), "boolean": T.BooleanType(), "int": T.IntegerType(), "long": T.LongType(),
        "float": T.FloatType(), "double": T.DoubleType(), "bytes": T.BinaryType(), "string": T.StringType(),
    }[t.name]

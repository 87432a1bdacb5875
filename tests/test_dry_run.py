"""What a proposed schema can read: the archives, and single values of every type."""

import json

import pytest
from framekit.functions.avro_schema import parse
from framekit.plans import dry_run

from . import brute
from .test_decoding_data import _rows, _writers


def test_outcomes_of_the_archive(spark, tables):
    writers, want = _writers(tables), {}
    for r in {(r["partition"], r["offset"]): r for r in _rows(tables, "avro_topic", ["partition", "offset", "timestamp", "value"])}.values():
        if r["value"] is None:
            continue
        schema_id, payload, outcome = brute.frame(r["value"], set(writers))
        if outcome is None:
            fields = writers[schema_id]
            if isinstance(fields, str) or not {"customer_id", "last_name", "first_name"} <= {f[0] for f in fields}:
                outcome = "incompatible_schema"
            else:
                try:
                    outcome = "ok" if brute.decode_record(payload, fields).get("tier", "none") is not None else "incompatible_value"
                except brute.Bad:
                    outcome = "bad_payload"
        want.setdefault((schema_id, outcome), []).append(r["timestamp"])
    rows = dry_run.dry_run_schema_change(spark, tables).collect()
    found = {(r.schema_id, r.outcome): (r.records, r.first_at.timestamp(), r.last_at.timestamp()) for r in rows}
    assert len(rows) == len(found)
    assert found == {k: (len(t), min(t).timestamp(), max(t).timestamp()) for k, t in want.items()}
    listed = dry_run.unreadable_records(spark, tables)
    assert listed.count() == sum(len(t) for (_, outcome), t in want.items() if outcome != "ok")


ENUM = {"type": "enum", "name": "E", "symbols": ["A", "B"]}
ONLY_B = {"type": "enum", "name": "E", "symbols": ["B", "C"]}
POINT = {"type": "record", "name": "P", "fields": [{"name": "x", "type": ["null", "int"]}, {"name": "e", "type": ENUM}]}
FAR = {"type": "record", "name": "P", "fields": [{"name": "x", "type": "double"}]}
# Writer and reader types, values, and which of them can be read.
CASES = [
    ("int", "double", [1, -5], [True, True]),
    ("long", "int", [1], None),
    (["null", "int"], "long", [None, 3], [False, True]),
    (["string", "int"], ["null", "long"], [("a", None), (None, 3)], [False, True]),
    (ENUM, ONLY_B, ["A", "B"], [False, True]),
    (ENUM, {"type": "enum", "name": "E", "symbols": ["C"]}, ["A"], None),
    ({"type": "array", "items": ["null", "int"]}, {"type": "array", "items": "int"}, [[], [1, 2], [1, None]], [True, True, False]),
    ({"type": "array", "items": "string"}, {"type": "array", "items": "int"}, [[], ["a"]], [True, False]),
    ({"type": "map", "values": ENUM}, {"type": "map", "values": ONLY_B}, [{}, {"k": "B"}, {"k": "B", "l": "A"}], [True, True, False]),
    (POINT, FAR, [(1, "A"), (None, "B")], [True, False]),
    (FAR, POINT, [(1.5,)], None),
]

"""The fields of JSON documents by path: types, counts and text lengths.

A field's path is that of its object and ``/`` with its name, in which ``~`` is
written ``~0`` and ``/`` as ``~1``. All elements of an array have its path and ``/~``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTS = "path string, parent string, type string, seen long, max_length long"
TYPES = {str: "string", bool: "boolean", int: "integer", float: "number", dict: "object", list: "array", type(None): "null"}


def _number(text: str) -> int | float:
    """A stand-in of the number's type; one without a fractional part is an integer."""
    whole, fraction, power = re.fullmatch(r"-?([0-9]+)(?:\.([0-9]+))?(?:[eE]([+-]?[0-9]+))?", text).groups()
    digits = (whole + (fraction or "")).rstrip("0")
    after = len(digits) - len(whole)  # digits behind the point before it moves
    # More digits than this move it further than any text is long.
    moved = int((power or "0")[:18])
    return 0 if not digits or after <= moved else 0.5


def _values(document: object) -> Iterator[tuple[str, str | None, object]]:
    """Every value in a document with its path and that of what holds it."""
    left = [("", None, document)]
    while left:
        path, parent, value = left.pop()
        yield path, parent, value
        if isinstance(value, dict):
            left += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", path, v) for name, v in value.items()]
        elif isinstance(value, list):
            left += [(f"{path}/~", path, v) for v in value]


def path_facts(documents: DataFrame, column: str) -> DataFrame:
    """For each path and type in the JSON objects of a text column: the number of
    values and the length of the longest text. The objects themselves have the empty
    path. Other text gives nothing; of a repeated name the last value counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = json.JSONDecoder(parse_int=lambda text: 0, parse_float=_number).decode
        for batch in batches:
            facts: dict[tuple, list] = {}
            for text in batch.column(0).to_pylist():
                try:
                    document = read(text) if text else None
                except ValueError:
                    continue
                if not isinstance(document, dict):
                    continue
                for path, parent, value in _values(document):
                    fact = facts.setdefault((path, parent, TYPES[type(value)]), [0, None])
                    fact[0] += 1
                    if isinstance(value, str):
                        fact[1] = max(fact[1] or 0, len(value))
            # Half a surrogate pair can be escaped in JSON, but isn't text.
            plain = lambda s: s and s.encode("utf-8", "replace").decode()
            rows = [(plain(path), plain(parent), kind, *fact) for (path, parent, kind), fact in facts.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.string()] * 3 + [pa.int64()] * 2)], ["path", "parent", "type", "seen", "max_length"])

    found = documents.select(column).mapInArrow(count, FACTS)
    return found.groupBy("path", "parent", "type").agg(F.sum("seen").alias("seen"), F.max("max_length").alias("max_length"))

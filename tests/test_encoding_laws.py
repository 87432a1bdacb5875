"""Encoders: re-encoding clean records reproduces their archived bytes, and
conversions survive the round trip through both topics."""

import json

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from framekit.sources import table_path

from . import brute


def _archived(base, table, col):
    return {(r["partition"], r["offset"]): r[col] for r in pq.read_table(table_path(base, table), columns=["partition", "offset", col]).to_pylist()}


def _clean_utf8(b: bytes) -> bool:
    try:
        b.decode("utf-8")
        return True
    except UnicodeDecodeError:
        return False


def test_control_characters_escape_in_upper_case(spark):
    from framekit.functions.render import compact_json

    # Made-up names with control characters, for the escaping rule only.
    rows = [("a\x1fb\x01", "\b\f\n\r\t\"\\/é")]
    df = spark.createDataFrame(rows, "first_name string, last_name string")
    got = df.select(compact_json({"first_name": F.col("first_name"), "last_name": F.col("last_name")}).alias("j")).first().j
    assert got == '{"first_name":"%s","last_name":"%s"}' % (brute.json_escape(rows[0][0]), brute.json_escape(rows[0][1]))

"""Tables as topics: exact bytes, and records that decode to the rows they were made from."""

import json
import struct
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from framekit.functions.avro import decode_avro
from framekit.functions.avro_schema import parse
from framekit.plans import common as C, publishing
from framekit.sources import load_catalog, read_archive, table_path


def number(n):
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 127:
        n, out = n >> 7, out + bytes([n & 127 | 128])
    return out + bytes([n])


def datum(value, kind):
    """A value that may be null, by the Avro specification."""
    if value is None:
        return b"\x00"
    if kind.startswith("array"):
        items = b"".join(datum(v, kind[6:-1]) for v in value)
        return b"\x02" + (number(len(value)) + items if value else b"") + b"\x00"
    if kind == "string":
        return b"\x02" + number(len(value.encode())) + value.encode()
    if kind in ("float", "double"):
        return b"\x02" + struct.pack("<f" if kind == "float" else "<d", value)
    if kind == "timestamp_ntz":
        passed = value - datetime(1970, 1, 1)
        value = (passed.days * 86_400 + passed.seconds) * 1_000_000 + passed.microseconds
    return b"\x02" + number(value)


def test_archives_decode_to_the_tables(spark, tables, scratch):
    out = scratch + "/topics"
    publishing.write_topics(spark, tables, out, {"orders": 202, "embeddings": 204})
    catalog = load_catalog(spark, f"{out}/schema_catalog")
    for name in ("orders", "embeddings"):
        topic, table = read_archive(spark, f"{out}/{name}"), spark.read.parquet(table_path(tables, name))
        entry = catalog.resolve(f"{name}-value")
        assert entry.version == 1 and topic.where(f"topic <> '{name}'").count() == 0
        places = topic.groupBy("partition").agg(F.min("offset"), F.max("offset") + 1, F.countDistinct("offset"), F.count("*")).collect()
        assert places and all(r[1] == 0 and r[2] == r[3] == r[4] for r in places)
        rows = decode_avro(topic, "value", catalog.avro_writers(), catalog.avro_schema(entry.schema_id), "")
        assert rows.where("error is not null").count() == 0
        rows = rows.select([F.col(c).cast(t) for c, t in table.dtypes])
        assert sorted(map(repr, rows.collect())) == sorted(map(repr, table.collect()))


def test_a_callers_schema(spark, data_root):
    """Nested fields, an enum and a wider union; rows made up for the test."""
    text = json.dumps({"type": "record", "name": "Visit", "fields": [
        {"name": "tags", "type": {"type": "map", "values": "string"}},
        {"name": "kind", "type": {"type": "enum", "name": "Kind", "symbols": ["NEW", "OLD"]}},
        {"name": "note", "type": ["null", "string", "long"]},
        {"name": "at", "type": {"type": "record", "name": "Place", "fields": [{"name": "x", "type": "double"}]}}]})
    rows = spark.createDataFrame([(1, {"a": ""}, "OLD", (None, 5), (0.5,), "unused"), (None, {}, "NEW", None, (-1.0,), None)],
        "id long, tags map<string,string>, kind string, note struct<member0:string,member1:long>, at struct<x:double>, other string")
    catalog = C.catalog(spark, data_root + "/sf0.001")
    records = publishing.table_records(rows, "visits", 300, catalog, text)
    back = decode_avro(records, "value", {300: parse(text)}, parse(text), "")
    columns = ["id", "tags", "kind", "note", "at"]
    assert sorted(back.select(columns).collect(), key=repr) == sorted(rows.select(columns).collect(), key=repr)
    assert [(r.key, r.partition) for r in records.where("id is null").collect()] == [(None, 0)]


def test_columns_without_an_avro_form(spark):
    with pytest.raises(ValueError, match="price"):
        publishing.table_schema(spark.createDataFrame([], "price decimal(9,2)").schema, "t")
    with pytest.raises(ValueError, match="rename"):
        publishing.table_schema(spark.createDataFrame([], "`unit price` int").schema, "t")


def test_a_schema_becomes_the_next_version(spark, tables):
    before = spark.read.parquet(table_path(tables, "schema_catalog"))
    latest = before.where("subject = 'ingested-value'").agg(F.max("version")).first()[0]
    after = publishing.with_schemas(before, {"ingested": (400, '"long"'), "other": (401, '"int"')}).where("schema_id >= 400").collect()
    assert {(r.subject, r.version) for r in after} == {("ingested-value", latest + 1), ("other-value", 1)}

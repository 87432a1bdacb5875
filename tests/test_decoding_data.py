"""Decoders over the project's tables, row by row against plain Python."""

import json
import os

import pyarrow.parquet as pq
import pytest

from framekit.plans import decoding
from framekit.sources import table_path

from . import brute


def _rows(base, table, cols):
    return pq.read_table(table_path(base, table), columns=cols).to_pylist()


def _writers(base):
    out = {}
    for r in _rows(base, "schema_catalog", ["schema_id", "schema_type", "schema_text"]):
        if r["schema_type"] == "AVRO":
            out[r["schema_id"]] = brute.simple_type(json.loads(r["schema_text"]))
    return out


def _latest_fields(base, subject, version=None):
    rows = [r for r in _rows(base, "schema_catalog", ["schema_id", "subject", "version", "schema_text"]) if r["subject"] == subject]
    rows.sort(key=lambda r: r["version"])
    pick = rows[-1] if version is None else next(r for r in rows if r["version"] == version)
    return brute.simple_type(json.loads(pick["schema_text"]))


def _key(r):
    return (r["partition"], r["offset"])


def test_decode_avro_values(spark, tables):
    writers = _writers(tables)
    reader = _latest_fields(tables, "ingested-value")
    got = sorted((tuple(r) for r in decoding.decode_avro_values(spark, tables).collect()), key=lambda t: (t[0], t[1], repr(t)))
    want = []
    for r in _rows(tables, "avro_topic", ["partition", "offset", "value"]):
        sid, vals, err = brute.decode_avro(r["value"], writers, reader)
        vals = vals or {}
        want.append((r["partition"], r["offset"], sid, vals.get("first_name"), vals.get("last_name"),
                     vals.get("customer_id"), vals.get("tier"), err))
    want.sort(key=lambda t: (t[0], t[1], repr(t)))
    assert got == want


def test_decode_evolved_values_version_1(spark, tables):
    writers = _writers(tables)
    reader = _latest_fields(tables, "ingested-value", 1)
    got = {(r.partition, r.offset, r.first_name, r.last_name, r.customer_id, r.error) for r in decoding.decode_evolved_values(spark, tables).collect()}
    want = set()
    for r in _rows(tables, "avro_topic", ["partition", "offset", "value"]):
        sid, vals, err = brute.decode_avro(r["value"], writers, reader)
        vals = vals or {}
        want.add((r["partition"], r["offset"], vals.get("first_name"), vals.get("last_name"), vals.get("customer_id"), err))
    assert got == want


def test_decode_avro_keys(spark, tables):
    writers = _writers(tables)
    reader = _latest_fields(tables, "transcoded-key")
    got = {(r.partition, r.offset, r.schema_id, r.client, r.clientID, r.error) for r in decoding.decode_avro_keys(spark, tables).collect()}
    want = set()
    for r in _rows(tables, "json_topic", ["partition", "offset", "key"]):
        sid, vals, err = brute.decode_avro(r["key"], writers, reader)
        vals = vals or {}
        want.add((r["partition"], r["offset"], sid, vals.get("client"), vals.get("clientID"), err))
    assert got == want


def test_decode_string_keys(spark, tables):
    writers = {i: t for i, t in _writers(tables).items() if t == "string"}
    got = {(r.partition, r.offset, r.raw_text, r.avro_text) for r in decoding.decode_string_keys(spark, tables).collect()}
    want = set()
    for r in _rows(tables, "avro_topic", ["partition", "offset", "key"]):
        k = r["key"]
        raw = None if k is None else k.decode("utf-8", "replace")
        _, vals, err = brute.decode_avro(k, writers, [("value", "string", False, None)])
        want.add((r["partition"], r["offset"], raw, None if err or vals is None else vals["value"]))
    assert got == want


def _json_ids(base):
    return {r["schema_id"] for r in _rows(base, "schema_catalog", ["schema_id", "schema_type"]) if r["schema_type"] == "JSON"}


def test_decode_json_values(spark, tables):
    known = _json_ids(tables)
    got = {(r.partition, r.offset, r.schema_id, r.first_name, r.last_name, r.customer_id, r.error)
           for r in decoding.decode_json_values(spark, tables).collect()}
    want = set()
    for r in _rows(tables, "json_topic", ["partition", "offset", "value"]):
        sid, payload, err = brute.frame(r["value"], known)
        vals = (None, None, None)
        if r["value"] is not None and err is None:
            try:
                text = payload.decode("utf-8")
            except UnicodeDecodeError:
                text = None
            bound, berr = brute.bind(text, allow_extra=False) if text is not None else (None, "malformed")
            if berr:
                err = "bad_payload"
            else:
                vals = bound
        want.add((r["partition"], r["offset"], sid, *vals, err))
    assert got == want


def test_check_json_contract(spark, tables):
    known = _json_ids(tables)
    got = sorted((r.partition, r.offset, r.valid, tuple(r.violations)) for r in decoding.check_json_contract(spark, tables).collect())
    want = []
    for r in _rows(tables, "json_topic", ["partition", "offset", "value"]):
        _, payload, err = brute.frame(r["value"], known)
        if r["value"] is None or err:
            continue
        try:
            v = brute.violations(payload.decode("utf-8"))
        except UnicodeDecodeError:
            v = ["malformed"]
        want.append((r["partition"], r["offset"], not v, tuple(v)))
    assert got == sorted(want)


@pytest.mark.parametrize("name", ["render_avro_text"])
def test_render_avro_text(spark, tables, name):
    writers = _writers(tables)
    reader = _latest_fields(tables, "ingested-value", 1)
    got = {(r.partition, r.offset, r.text) for r in decoding.render_avro_text(spark, tables).collect()}
    want = set()
    for r in _rows(tables, "avro_topic", ["partition", "offset", "value"]):
        _, vals, err = brute.decode_avro(r["value"], writers, reader)
        if r["value"] is None or err:
            continue
        text = '{"first_name": "%s", "last_name": "%s", "customer_id": %d}' % (
            brute.avro_text_escape(vals["first_name"]), brute.avro_text_escape(vals["last_name"]), vals["customer_id"])
        want.add((r["partition"], r["offset"], text))
    assert got == want


def test_tables_exist(tables):
    assert os.path.exists(table_path(tables, "avro_topic"))

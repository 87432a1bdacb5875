"""Frame and Avro byte handling against known byte vectors."""

import random

import pytest
from pyspark.sql import functions as F

from framekit.functions import binary as B
from framekit.functions.avro import encode_avro
from framekit.operators.decode import decode_avro_column, decode_string_column, split_frames
from framekit.sources.catalog import Entry, SchemaCatalog

from . import brute

V1 = '{"type":"record","name":"R","fields":[{"name":"first_name","type":"string"},{"name":"last_name","type":"string"},{"name":"customer_id","type":"int"}]}'
V2 = ('{"type":"record","name":"R","fields":[{"name":"customer_id","type":"int"},'
      '{"name":"tier","type":["null","string"],"default":null},{"name":"last_name","type":"string"},{"name":"first_name","type":"string"}]}')
KEY = '{"type":"record","name":"K","fields":[{"name":"client","type":"string"},{"name":"clientID","type":"int"}]}'


@pytest.fixture(scope="module")
def catalog():
    return SchemaCatalog([
        Entry(1, "ingested-value", 1, "AVRO", V1),
        Entry(1, "relayed-value", 1, "AVRO", V1),
        Entry(2, "transcoded-key", 1, "AVRO", KEY),
        Entry(3, "transcoded-value", 1, "JSON", '{"type":"object"}'),
        Entry(4, "ingested-key", 1, "AVRO", '"string"'),
        Entry(5, "ingested-value", 2, "AVRO", V2),
    ])


# (framed hex, expected (first_name, last_name, customer_id) read as version 1, or error).
# Made up for the test, including the deliberately broken frames and payloads.
VALUE_VECTORS = [
    ("0000000001064164610A4279726F6EA68BB09909", ("Ada", "Byron", 1234567891)),
    ("0000000001000000", ("", "", 0)),
    ("0000000001085A6FC3AB06E69D8E01", ("Zoë", "李", -1)),
    ("000000000102410242FEFFFFFF0F", ("A", "B", 2147483647)),
    ("000000000102410242FFFFFFFF0F", ("A", "B", -2147483648)),
    ("00000000010661226204630A8001", ('a"b', "c\n", 64)),
    ("00000000050E0208676F6C640A4279726F6E06416461", ("Ada", "Byron", 7)),
    ("000000", "short_frame"),
    ("0100000001000000", "bad_magic"),
    ("0000000063000000", "unknown_schema"),
    ("0000000001064164", "bad_payload"),
    ("0000000001064164610A4279726F6E0EFF", ("Ada", "Byron", 7)),
    ("000000000102FF000E", ("�", "", 7)),
]


def test_value_vectors(spark, catalog):
    rows = [(i, bytes.fromhex(h)) for i, (h, _) in enumerate(VALUE_VECTORS)] + [(99, None)]
    df = spark.createDataFrame(rows, "i int, value binary")
    out = {r.i: r for r in decode_avro_column(df, catalog, "value", "ingested-value", 1).collect()}
    for i, (_, want) in enumerate(VALUE_VECTORS):
        r = out[i]
        if isinstance(want, str):
            assert (r.error, r.first_name) == (want, None), i
        else:
            assert (r.first_name, r.last_name, r.customer_id, r.error) == (*want, None), i
    assert out[99].error is None and out[99].first_name is None


def test_latest_reader_fills_default(spark, catalog):
    df = spark.createDataFrame([(bytes.fromhex(VALUE_VECTORS[0][0]),), (bytes.fromhex(VALUE_VECTORS[6][0]),)], "value binary")
    out = decode_avro_column(df, catalog, "value", "ingested-value").collect()
    assert [(r.first_name, r.customer_id, r.tier) for r in out] == [("Ada", 1234567891, None), ("Ada", 7, "gold")]


def test_encode_round_trip(spark, catalog):
    rows = [(bytes.fromhex(h),) for h, want in VALUE_VECTORS[:6]]
    df = decode_avro_column(spark.createDataFrame(rows, "value binary"), catalog, "value", "ingested-value", 1)
    enc, _ = encode_avro({n: F.col(n) for n in ("first_name", "last_name", "customer_id")}, catalog.avro_schema(1), 1)
    assert all(r.value == r.enc for r in df.select("value", enc.alias("enc")).collect())


def test_null_field_is_reported(spark, catalog):
    df = spark.createDataFrame([("A", None, 1)], "first_name string, last_name string, customer_id int")
    enc, null_field = encode_avro({n: F.col(n) for n in df.columns}, catalog.avro_schema(1), 1)
    r = df.select(enc.alias("v"), null_field.alias("n")).first()
    assert r.v is None and r.n is True


def test_key_vectors(spark, catalog):
    df = spark.createDataFrame([(bytes.fromhex("00000000020861636D65A68BB09909"),)], "key binary")
    r = decode_avro_column(df, catalog, "key", "transcoded-key").first()
    assert (r.client, r.clientID, r.error) == ("acme", 1234567891, None)
    # Made-up keys: one framed string, one unframed text, one too short.
    df = spark.createDataFrame([(bytes.fromhex("00000000041431323334353637383931"),), (b"12345",), (b"1234",)], "key binary")
    got = [(r.k_value, r.k_error) for r in decode_string_column(df, catalog, "key", "k_").collect()]
    assert got == [("1234567891", None), (None, "bad_magic"), (None, "short_frame")]


def test_split_frames(spark):
    # Made-up frames: empty, one short and one with a bad magic byte.
    df = spark.createDataFrame([(1, b"", bytes.fromhex("0000000001AB")), (2, None, b"\x07")], "offset long, key binary, value binary")
    got = sorted((r.offset, r.side, r.length, r.magic, r.schema_id, r.payload) for r in split_frames(df).collect())
    assert got == [(1, "key", 0, None, None, None), (1, "value", 6, 0, 1, bytearray(b"\xab")), (2, "value", 1, 7, None, None)]


def test_varints_round_trip_at_limits(spark):
    values = [0, 1, -1, 63, -64, 64, 2**31 - 1, -(2**31), 2**40, -(2**62), 2**63 - 1, -(2**63)]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    enc = df.select("n", B.avro_int_bytes(F.col("n")).alias("b"))
    w0, w1 = B.varint_windows(F.col("b"), F.lit(1))
    raw, ln = B.read_varint(w0, w1, F.octet_length("b"), 10)
    out = enc.select("n", "b", B.zigzag_long(raw).alias("back"), ln.alias("ln")).collect()
    for r in out:
        assert r.back == r.n and r.ln == len(r.b)


WIDE = ('{"type":"record","name":"W","fields":[{"name":"a","type":"long"},{"name":"b","type":"boolean"},'
        '{"name":"c","type":"bytes"},{"name":"d","type":["null","long"]},{"name":"e","type":"string"}]}')


def test_wide_record_round_trip(spark):
    """Longs at the 64-bit limits, booleans, bytes and a nullable long
    survive encode then decode, and match the record-by-record decoder."""
    cat = SchemaCatalog([Entry(9, "wide-value", 1, "AVRO", WIDE)])
    rnd = random.Random(11)
    longs = [0, -1, 1, 2**63 - 1, -(2**63), 2**40, -(2**35) + 3]
    rows = []
    for i in range(60):
        rows.append((rnd.choice(longs), rnd.random() < 0.5, bytes(rnd.randrange(256) for _ in range(rnd.randrange(0, 9))),
                     None if i % 3 == 0 else rnd.choice(longs), "x" * rnd.randrange(0, 130) + "é"))
    df = spark.createDataFrame(rows, "a long, b boolean, c binary, d long, e string")
    from framekit.functions.avro import with_avro

    enc = with_avro(df, "value", {n: F.col(n) for n in "abcde"}, cat.avro_schema(9), 9)
    out = decode_avro_column(enc.select("a", "b", "c", "d", "e", F.col("value").alias("raw")), cat, "raw", "wide-value", prefix="r_")
    got = out.collect()
    fields = brute.simple_type(__import__("json").loads(WIDE))
    for r in got:
        assert (r.r_a, r.r_b, bytes(r.r_c), r.r_d, r.r_e, r.r_error) == (r.a, r.b, bytes(r.c), r.d, r.e, None)
        _, vals, err = brute.decode_avro(bytes(r.raw), {9: fields}, fields)
        assert err is None and (vals["a"], vals["d"], vals["e"]) == (r.a, r.d, r.e)

"""Property tests of the Avro codec, and plan checks of the decoders."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from framekit.functions.avro import with_avro
from framekit.operators.decode import decode_avro_column, decode_json_column
from framekit.plans.tables import from_offsets
from framekit.sources.catalog import Entry, SchemaCatalog

V2 = ('{"type":"record","name":"R","fields":[{"name":"customer_id","type":"int"},'
      '{"name":"tier","type":["null","string"],"default":null},{"name":"last_name","type":"string"},{"name":"first_name","type":"string"}]}')
CATALOG = SchemaCatalog([Entry(5, "ingested-value", 1, "AVRO", V2), Entry(3, "transcoded-value", 1, "JSON",
                         '{"type":"object","properties":{"first_name":{"type":"string"},"last_name":{"type":"string"},"customer_id":{"type":"integer"}}}')])

names = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=300)
rows = st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), st.none() | names, names, names), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_avro_round_trip(spark, data):
    df = spark.createDataFrame(data, "customer_id int, tier string, last_name string, first_name string")
    enc = with_avro(df, "value", {c: F.col(c) for c in df.columns}, CATALOG.avro_schema(5), 5)
    out = decode_avro_column(enc.select(*df.columns, F.col("value").alias("raw")), CATALOG, "raw", "ingested-value", prefix="d_")
    for r in out.collect():
        assert r.d_error is None
        assert (r.d_customer_id, r.d_tier, r.d_last_name, r.d_first_name) == (r.customer_id, r.tier, r.last_name, r.first_name)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decoders_need_no_shuffle_and_no_python(spark):
    df = spark.createDataFrame([(b"\x00\x00\x00\x00\x05\x02\x00\x02A\x02B", b"\x00\x00\x00\x00\x03{}")], "value binary, jvalue binary")
    out = decode_avro_column(df, CATALOG, "value", "ingested-value")
    out = decode_json_column(out, CATALOG, "jvalue", "transcoded-value", prefix="j_")
    enc = with_avro(out, "again", {c: F.col(c) for c in ("customer_id", "tier", "last_name", "first_name")}, CATALOG.avro_schema(5), 5)
    plan = _plan(enc)
    for node in ("Exchange", "ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInArrow"):
        assert node not in plan
    r = enc.first()
    assert (r.customer_id, r.first_name, r.error) == (1, "B", None)
    assert bytes(r.again) == bytes(r.value)


def test_records_stay_where_they_are_when_start_offsets_apply(spark):
    """A partition's records would not fit one task; its start offset fits all."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    records = spark.range(10).selectExpr("cast(null as binary) key", "cast(null as binary) value", "'a' topic", "cast(id % 2 as int) partition", "id offset",
                                         "current_timestamp() timestamp", "0 timestampType", "cast(null as array<struct<key:string,value:binary>>) headers")
    starts = spark.createDataFrame([(1, 7)], "partition int, __start long")
    try:
        spark.conf.set(key, "-1")
        kept = from_offsets(records, starts)
        assert "hashpartitioning" not in kept._jdf.queryExecution().executedPlan().toString()
        assert {r.offset for r in kept.collect()} == {0, 2, 4, 6, 7, 8, 9}
    finally:
        spark.conf.set(key, before)

"""Jobs that decode archived topics into typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import binary as B
from ..functions.render import avro_record_text, compact_json, utc_timestamp_text
from ..operators.decode import (
    decode_avro_column, decode_json_column, decode_string_column, dedupe_records,
    json_contract_column, last_header, split_frames,
)
from . import common as C


def split_frames_job(spark: SparkSession, base: str) -> DataFrame:
    """Magic byte, schema id and payload of every non-null key and value of
    the ingested topic."""
    df = C.avro_topic(spark, base).select("partition", "offset", "key", "value")
    return split_frames(df).select("partition", "offset", "side", "length", "magic", "schema_id", "payload")


def decode_avro_values(spark: SparkSession, base: str) -> DataFrame:
    """Every value of the ingested topic decoded under the latest value
    schema, with the reason for failures."""
    cat = C.catalog(spark, base)
    df = C.avro_rows(spark, base).select("partition", "offset", "value")
    out = decode_avro_column(df, cat, "value", C.value_subject(C.INGESTED))
    return out.select("partition", "offset", "schema_id", "first_name", "last_name", "customer_id", "tier", "error")


def decode_evolved_values(spark: SparkSession, base: str, reader_version: int = 1) -> DataFrame:
    """Values of every writer version read as one chosen reader version."""
    cat = C.catalog(spark, base)
    subject = C.value_subject(C.INGESTED)
    df = C.avro_rows(spark, base).select("partition", "offset", "value")
    out = decode_avro_column(df, cat, "value", subject, reader_version)
    versions = {e.schema_id: e.version for e in cat.versions(subject)}
    wv = F.lit(None).cast("int")
    for sid, v in sorted(versions.items()):
        wv = F.when(F.col("schema_id") == F.lit(sid), F.lit(v)).otherwise(wv)
    return out.withColumn("writer_version", wv).select(
        "partition", "offset", "schema_id", "writer_version", "first_name", "last_name", "customer_id", "error")


def decode_avro_keys(spark: SparkSession, base: str) -> DataFrame:
    """Record keys of the transcoded topic decoded into client and clientID."""
    cat = C.catalog(spark, base)
    df = C.json_rows(spark, base).select("partition", "offset", "key")
    out = decode_avro_column(df, cat, "key", C.key_subject(C.TRANSCODED))
    return out.select("partition", "offset", "schema_id", "client", "clientID", "error")


def decode_json_values(spark: SparkSession, base: str) -> DataFrame:
    """JSON values of the transcoded topic bound like the record class."""
    cat = C.catalog(spark, base)
    df = C.json_rows(spark, base).select("partition", "offset", "value")
    out = decode_json_column(df, cat, "value", C.value_subject(C.TRANSCODED))
    return out.select("partition", "offset", "schema_id", "first_name", "last_name", "customer_id", "error")


def decode_pairs(df: DataFrame, cat, topic: str = C.TRANSCODED) -> DataFrame:
    """Decode the Avro key (``k_`` columns) and the JSON value (``v_``
    columns) of transcoded records side by side."""
    df = decode_avro_column(df, cat, "key", C.key_subject(topic), prefix="k_")
    return decode_json_column(df, cat, "value", C.value_subject(topic), prefix="v_")


def decode_key_value_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Key and value of each transcoded record decoded together; a failure on
    one side leaves the other decoded."""
    cat = C.catalog(spark, base)
    df = decode_pairs(C.json_rows(spark, base).select("partition", "offset", "key", "value"), cat)
    return df.select(
        "partition", "offset", F.col("k_client").alias("client"), F.col("k_clientID").alias("clientID"),
        F.col("v_first_name").alias("first_name"), F.col("v_last_name").alias("last_name"),
        F.col("v_customer_id").alias("customer_id"),
        F.col("k_error").alias("key_error"), F.col("v_error").alias("value_error"))


def decode_string_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys of the ingested topic read as plain text and as framed Avro strings."""
    cat = C.catalog(spark, base)
    df = C.avro_rows(spark, base).select("partition", "offset", "key")
    out = decode_string_column(df, cat, "key", "k_")
    return out.select("partition", "offset", B.utf8_text(F.col("key")).alias("raw_text"),
                      F.when(F.col("k_error").isNull(), F.col("k_value")).alias("avro_text"))


def decoded_ingested(spark: SparkSession, base: str, cat=None, distinct: bool = False) -> DataFrame:
    """The ingested topic with key text (``key_text``, ``key_error``) and value
    fields decoded under the latest value schema."""
    cat = cat or C.catalog(spark, base)
    # Removing copies shuffles the records anyway; otherwise spread a
    # single-split input before the per-row decoding.
    df = dedupe_records(C.avro_topic(spark, base)) if distinct else C.avro_rows(spark, base)
    df = decode_string_column(df, cat, "key", "k_")
    df = decode_avro_column(df, cat, "value", C.value_subject(C.INGESTED))
    return df.withColumnRenamed("k_value", "key_text").withColumnRenamed("k_error", "key_error").drop("k_schema_id")


def quarantine_undecodable(spark: SparkSession, base: str) -> DataFrame:
    """Every (record, side) of the ingested topic whose bytes fail to decode,
    with the reason and the failing bytes."""
    df = decoded_ingested(spark, base, distinct=True)
    sides = F.array(
        F.when(F.col("key_error").isNotNull(), F.struct(F.lit("key").alias("side"), F.col("key_error").alias("reason"), F.col("key").alias("raw"))),
        F.when(F.col("error").isNotNull(), F.struct(F.lit("value").alias("side"), F.col("error").alias("reason"), F.col("value").alias("raw"))),
    )
    return (
        df.select("partition", "offset", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("q"))
        .select("partition", "offset", "q.side", "q.reason", "q.raw")
    )


def decodable_records(spark: SparkSession, base: str) -> DataFrame:
    """The main output beside the quarantine: records of the ingested topic
    whose key and value both decode (null bytes decode to null), one row per
    record with its decoded fields."""
    df = decoded_ingested(spark, base, distinct=True)
    return df.filter(F.col("key_error").isNull() & F.col("error").isNull()).select(
        "partition", "offset", "timestamp", "key_text", "schema_id", "first_name", "last_name", "customer_id", "tier")


def check_json_contract(spark: SparkSession, base: str) -> DataFrame:
    """Violations of each well-framed JSON value against its declared schema."""
    cat = C.catalog(spark, base)
    df = C.json_rows(spark, base).select("partition", "offset", "value")
    return json_contract_column(df, cat, "value", C.value_subject(C.TRANSCODED)).select("partition", "offset", "valid", "violations")


def archive_topic_table(spark: SparkSession, base: str) -> DataFrame:
    """The ingested topic as a typed table, one row per record."""
    df = decoded_ingested(spark, base, distinct=True)
    return df.select(
        "partition", "offset", "timestamp", "key_text", "schema_id",
        "first_name", "last_name", "customer_id", "tier", "error")


def archive_topic_rows(df: DataFrame, cat) -> DataFrame:
    """Typed rows of raw ingested records (for batch and streaming landing)."""
    df = decode_string_column(df, cat, "key", "k_")
    df = decode_avro_column(df, cat, "value", C.value_subject(C.INGESTED))
    return df.select(
        "partition", "offset", "timestamp", F.col("k_value").alias("key_text"), "schema_id",
        "first_name", "last_name", "customer_id", "tier", "error")


def archive_json_topic_table(spark: SparkSession, base: str) -> DataFrame:
    """The transcoded topic as a typed table, one row per record."""
    cat = C.catalog(spark, base)
    return archive_json_rows(dedupe_records(C.json_topic(spark, base)), cat)


def archive_json_rows(df: DataFrame, cat) -> DataFrame:
    df = decode_pairs(df, cat)
    return df.select(
        "partition", "offset", "timestamp",
        F.col("k_client").alias("client"), F.col("k_clientID").alias("clientID"),
        F.col("v_first_name").alias("first_name"), F.col("v_last_name").alias("last_name"),
        F.col("v_customer_id").alias("customer_id"),
        F.col("k_error").alias("key_error"), F.col("v_error").alias("value_error"))


def render_v1(df: DataFrame, cat) -> DataFrame:
    """Decode values as ingested-value version 1 and render the record text
    (``text``); keeps rows whose non-null value decodes."""
    df = decode_avro_column(df, cat, "value", C.value_subject(C.INGESTED), 1)
    df = df.filter(F.col("value").isNotNull() & F.col("error").isNull())
    return df.withColumn("text", avro_record_text([
        ("first_name", F.col("first_name"), True),
        ("last_name", F.col("last_name"), True),
        ("customer_id", F.col("customer_id"), False),
    ]))


def render_avro_text(spark: SparkSession, base: str) -> DataFrame:
    """Each decodable ingested record rendered in the record text form."""
    cat = C.catalog(spark, base)
    df = C.avro_rows(spark, base).select("partition", "offset", "value")
    return render_v1(df, cat).select("partition", "offset", "text")


def promote_header_key(spark: SparkSession, base: str, name: str = "recKey") -> DataFrame:
    """Each record keyed by the value of its last header called ``name``."""
    df = C.avro_topic(spark, base)
    return df.select("partition", "offset", last_header(F.col("headers"), name).alias("key"), "value")


def export_lines(df: DataFrame) -> DataFrame:
    """JSON lines of decoded ingested records (``line``)."""
    line = compact_json({
        "partition": F.col("partition"),
        "offset": F.col("offset"),
        "timestamp": utc_timestamp_text(F.col("timestamp")),
        "customer_id": F.col("customer_id"),
        "first_name": F.col("first_name"),
        "last_name": F.col("last_name"),
        "tier": F.col("tier"),
    }, keep_nulls=True)
    return df.withColumn("line", line)


def export_decoded_json_lines(spark: SparkSession, base: str) -> DataFrame:
    """The decoded ingested topic as JSON lines, one object per record."""
    df = decoded_ingested(spark, base, distinct=True)
    df = df.filter(F.col("value").isNotNull() & F.col("error").isNull())
    return export_lines(df).select("partition", "offset", "line")

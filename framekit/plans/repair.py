"""Jobs that compare the two topics and complete the transcoded one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.asof import latest_before
from ..operators.decode import decode_avro_column, decode_json_column, dedupe_records
from ..operators.materialize import materialize
from ..operators.offsets import next_offsets
from ..sources import ENVELOPE
from . import common as C
from .encoding import encode_transcoded
from .tables import log_end_offsets, upsert_customer_profiles


def _transcoded_customers(topic: DataFrame, cat) -> DataFrame:
    """Decodable records of the transcoded topic that name a customer.

    They are written before use: joins on decoded columns would otherwise push
    their conditions into the decoding, which then runs for each of them.
    """
    df = decode_json_column(topic.select("topic", "partition", "offset", "timestamp", "value"), cat, "value", C.value_subject(C.TRANSCODED))
    df = materialize(df.select("topic", "partition", "offset", "timestamp", "value", "first_name", "last_name", "customer_id", "error").filter(F.col("value").isNotNull()).drop("value"))
    return df.filter(F.col("error").isNull() & F.col("customer_id").isNotNull()).drop("error")


def add_tier_to_transcoded(spark: SparkSession, base: str) -> DataFrame:
    """Each transcoded record with the tier that its customer had at that time.

    The transcoded topic's format has no tier, so it is taken from the customer's
    latest earlier record in the ingested topic; ``profile_at`` is that record's
    time. Records of customers unknown by then stay, with null in both.
    """
    cat = C.catalog(spark, base)
    events = _transcoded_customers(dedupe_records(C.json_topic(spark, base)), cat).drop("topic")
    profiles = decode_avro_column(C.avro_topic(spark, base).select("partition", "offset", "timestamp", "value"), cat, "value", C.value_subject(C.INGESTED))
    profiles = profiles.filter(F.col("value").isNotNull()).select("customer_id", "timestamp", "partition", "offset", "tier", "error")
    profiles = materialize(profiles).filter(F.col("error").isNull()).withColumn("profile_at", F.col("timestamp"))
    return latest_before(events, profiles, "customer_id", "timestamp", ["partition", "offset"], ["tier", "profile_at"]).select(
        "partition", "offset", "timestamp", "first_name", "last_name", "customer_id", "tier", "profile_at")


def missing_or_changed(wanted: DataFrame, present: DataFrame) -> DataFrame:
    """Customers of ``wanted`` that ``present`` lacks or has under other names,
    with the reason; nulls are equal to each other and to nothing else."""
    held = present.select("customer_id", F.struct("first_name", "last_name").alias("__held"))
    joined = wanted.select("customer_id", "first_name", "last_name").join(held, "customer_id", "left")
    reason = F.when(F.col("__held").isNull(), "missing").when(~F.struct("first_name", "last_name").eqNullSafe(F.col("__held")), "changed")
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("__held")


def repair_records(spark: SparkSession, base: str, transcoded: DataFrame, client: str) -> DataFrame:
    """As ``repair_transcoded_topic``, for a given state of the transcoded topic."""
    cat = C.catalog(spark, base)
    latest = F.max(F.struct("timestamp", "partition", "offset", "first_name", "last_name")).alias("last")
    present = _transcoded_customers(transcoded, cat).groupBy("customer_id").agg(latest).select("customer_id", "last.first_name", "last.last_name")
    due = materialize(missing_or_changed(materialize(upsert_customer_profiles(spark, base)), present))
    due = due.select("customer_id", "reason", *[F.col(c).alias(f"a_{c}") for c in ("first_name", "last_name", "customer_id")])
    return encode_transcoded(due, cat, client).select(
        "customer_id", "reason", F.col("t_key").alias("key"), F.col("t_value").alias("value"), F.col("t_partition").alias("partition"))


def repair_transcoded_topic(spark: SparkSession, base: str, client: str = C.DEFAULT_CLIENT) -> DataFrame:
    """Records that bring the transcoded topic up to date after its transcoder was
    down or skipped a backlog: one for each customer whose latest profile in the
    ingested topic is missing there or has other names."""
    return repair_records(spark, base, C.json_topic(spark, base), client)


def append_repairs(repairs: DataFrame, topic: DataFrame, archive: str) -> None:
    """Append repair records to the transcoded topic's archive, in folders by partition.

    They follow the offsets of ``topic``, the archive's rows so far, and are a
    microsecond later than all of these, so that they are each customer's latest.
    """
    ends = log_end_offsets(topic).withColumnRenamed("__start", "end")
    last = topic.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    now = F.current_timestamp() if last is None else F.timestamp_micros(F.lit(last + 1))
    placed = next_offsets(repairs, "partition", ["customer_id"], ends)
    rows = placed.select("key", "value", F.lit(C.TRANSCODED).alias("topic"), "partition", F.col("next_offset").alias("offset"), now.alias("timestamp"),
                         F.lit(0).alias("timestampType"), F.lit(None).cast(ENVELOPE["headers"].dataType).alias("headers"))
    rows.write.mode("append").partitionBy("partition").parquet(archive)

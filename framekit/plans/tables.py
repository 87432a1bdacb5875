"""Jobs that maintain tables from the archives: deduplication, compaction,
customer profiles and histories, and offset-range reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import dedupe_records
from ..operators.history import validity_runs
from ..operators.materialize import materialize
from ..sources import ENVELOPE_COLUMNS
from . import common as C
from .decoding import decoded_ingested


def drop_replayed_records(spark: SparkSession, base: str) -> DataFrame:
    """The ingested archive with one row per topic record."""
    return dedupe_records(C.avro_topic(spark, base)).select(*ENVELOPE_COLUMNS)


def latest_per_key_winners(df: DataFrame) -> DataFrame:
    """The record with the greatest offset of each (partition, key),
    tombstones included. Applying it to its own output changes nothing, so
    per-batch winners merge into the winners of the whole stream. A hot key
    costs one partial row per task."""
    latest = F.max(F.struct("offset", "value", "timestamp"))
    return (
        df.filter(F.col("key").isNotNull())
        .groupBy("partition", "key").agg(latest.alias("__l"))
        .select("partition", "key", "__l.offset", "__l.value", "__l.timestamp")
    )


def live_values(winners: DataFrame) -> DataFrame:
    """Winning records whose key no tombstone deleted."""
    return winners.filter(F.col("value").isNotNull())


def latest_value_per_key(spark: SparkSession, base: str) -> DataFrame:
    """A compacted view of the ingested topic: the latest value per key and
    partition."""
    return live_values(latest_per_key_winners(C.avro_topic(spark, base)))


def profile_events(decoded: DataFrame) -> DataFrame:
    """Set and delete events of customers: a decoded value sets its
    customer's row; a tombstone whose key holds an integer deletes it."""
    sets = F.col("value").isNotNull() & F.col("error").isNull()
    deletes = F.col("value").isNull() & F.col("key_text").try_cast("int").isNotNull()
    return decoded.filter(sets | deletes).select(
        F.when(sets, F.col("customer_id")).otherwise(F.col("key_text").try_cast("int")).alias("customer_id"),
        "timestamp", "partition", "offset", (~sets).alias("deleted"), "first_name", "last_name", "tier")


def profile_winners(events: DataFrame) -> DataFrame:
    """The winning event per customer, deletes included: greatest
    (timestamp, partition, offset). Idempotent, so batch winners merge."""
    win = F.max(F.struct("timestamp", "partition", "offset", "deleted", "first_name", "last_name", "tier"))
    return events.groupBy("customer_id").agg(win.alias("__w")).select(
        "customer_id", "__w.timestamp", "__w.partition", "__w.offset", "__w.deleted",
        "__w.first_name", "__w.last_name", "__w.tier")


def live_profiles(winners: DataFrame) -> DataFrame:
    """Customers whose winning event is not a delete, with that event's names
    and tier."""
    return winners.filter(~F.col("deleted")).select(
        "customer_id", "first_name", "last_name", "tier", F.col("timestamp").alias("updated_at"), "partition", "offset")


def upsert_customer_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The latest decoded names and tier per customer id."""
    return live_profiles(profile_winners(profile_events(decoded_ingested(spark, base))))


def customer_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity history of each customer's names and tier: one row per run of
    unchanged values."""
    df = decoded_ingested(spark, base, distinct=True)
    events = df.filter(F.col("value").isNotNull() & F.col("error").isNull()).select(
        "customer_id", "timestamp", "partition", "offset", "first_name", "last_name", "tier")
    # Decoding costs the most here; a repeated task of the run detection reads its result.
    events = materialize(events)
    runs = validity_runs(events, "customer_id", "timestamp", ["timestamp", "partition", "offset"],
                         ["first_name", "last_name", "tier"])
    return runs.select("customer_id", "first_name", "last_name", "tier", "valid_from", "valid_to", "events")


def offset_range(df: DataFrame, start: dict[int, int], end: dict[int, int]) -> DataFrame:
    """Records with start[partition] <= offset < end[partition]. The bounds
    are one simple range per partition, joined by OR, so the parquet reader
    skips row groups by their offset statistics."""
    conds = [
        (F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(start[p]))) & (F.col("offset") < F.lit(int(end[p])))
        for p in sorted(set(start) & set(end))
    ]
    if not conds:
        return df.limit(0)
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return df.filter(cond)


# The default window a replay reads: offsets 1000 up to 3000 of partitions 0-2.
DEFAULT_REPLAY_START = {0: 1000, 1: 1000, 2: 1000}
DEFAULT_REPLAY_END = {0: 3000, 1: 3000, 2: 3000}


def replay_offset_range(spark: SparkSession, base: str, start: dict | None = None, end: dict | None = None) -> DataFrame:
    """A bounded offset range of each partition, once per record."""
    start = DEFAULT_REPLAY_START if start is None else start
    end = DEFAULT_REPLAY_END if end is None else end
    df = offset_range(C.avro_topic(spark, base), start, end)
    return dedupe_records(df).select(*ENVELOPE_COLUMNS)


def log_end_offsets(df: DataFrame) -> DataFrame:
    """Per partition, the greatest offset plus one."""
    return df.groupBy("partition").agg((F.max("offset") + 1).alias("__start"))


def from_offsets(df: DataFrame, start: DataFrame) -> DataFrame:
    """Rows at or after their partition's start offset; partitions without
    a start are read from their first offset. ``start`` has one row per
    partition and goes to the records: dealt out by partition, they would meet
    in a few large tasks."""
    joined = df.join(F.broadcast(start), "partition", "left")
    return joined.filter(F.col("__start").isNull() | (F.col("offset") >= F.col("__start"))).select(*ENVELOPE_COLUMNS)


def start_at_latest_offsets(spark: SparkSession, base: str, start: dict | None = None) -> DataFrame:
    """Archive rows at or past the log end seen at the first start; with the
    snapshot taken from the whole archive, nothing is left to read."""
    df = C.avro_topic(spark, base)
    if start is None:
        snap = log_end_offsets(df)
    else:
        snap = spark.createDataFrame([(int(p), int(o)) for p, o in start.items()], "partition int, __start long")
    return from_offsets(df, snap)


def read_topic_envelope(spark: SparkSession, base: str) -> DataFrame:
    """The ingested archive read in the declared envelope schema, as is."""
    return C.avro_topic(spark, base).select(*ENVELOPE_COLUMNS)

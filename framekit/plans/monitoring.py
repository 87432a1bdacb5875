"""Health, usage and lag reports over the topic archives and consumer commits.

Reports that count records first reduce archive rows to one per topic record
(copies from replayed writes share topic, partition and offset), then
aggregate with map-side partial aggregation, so a hot key or customer costs
one partial row per task rather than one shuffled row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import binary as B
from ..functions.render import utc_date, utc_minute
from ..operators.decode import decode_json_column, dedupe_records, json_contract_column
from ..operators.deliveries import hourly_deliveries
from ..operators.offsets import flag_late, offset_gaps, pending_counts, resume_positions as latest_commits
from ..operators.sketches import frequent_items
from ..operators.topk import top_k_per_group
from . import common as C
from .decoding import decode_pairs, decoded_ingested


def _record_bytes() -> F.Column:
    return F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))


def topic_partition_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Records, bytes, tombstones, replays and offset and time ranges per
    topic partition of both archives."""
    rows = C.both_topics(spark, base).select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").isNull().alias("null_key"), F.col("value").isNull().alias("null_value"),
        _record_bytes().alias("bytes"))
    per_record = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.first("timestamp").alias("timestamp"),
        F.first("null_key").alias("null_key"), F.first("null_value").alias("null_value"),
        F.first("bytes").alias("bytes"))
    return per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replayed"),
        F.sum(F.col("null_key").cast("long")).alias("null_keys"),
        F.sum(F.col("null_value").cast("long")).alias("null_values"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("min_ts"), F.max("timestamp").alias("max_ts"))


def offset_gap_report(spark: SparkSession, base: str) -> DataFrame:
    """Missing offset ranges inside each partition of both archives."""
    df = C.both_topics(spark, base).select("topic", "partition", "offset")
    return offset_gaps(df)


def schema_version_usage(spark: SparkSession, base: str) -> DataFrame:
    """Records per topic, side, writer schema id and day."""
    cat = C.catalog(spark, base)
    known = sorted({e.schema_id for e in cat.entries})

    def framed_id(side: str) -> F.Column:
        b = F.col(side)
        return F.when((F.octet_length(b) >= 5) & (B.frame_magic(b) == 0), B.frame_schema_id(b))

    # Frame ids are read before copies are removed, so only a few narrow
    # columns are shuffled, not the key and value bytes.
    ids = C.both_topics(spark, base).select(
        "topic", "partition", "offset", utc_date(F.col("timestamp")).alias("day"),
        framed_id("key").alias("key_id"), framed_id("value").alias("value_id"))
    df = dedupe_records(ids)
    sides = F.array(*[
        F.when(F.col(f"{side}_id").isNotNull(), F.struct(F.lit(side).alias("side"), F.col(f"{side}_id").alias("schema_id")))
        for side in ("key", "value")])
    used = df.select("topic", "day", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("s"))
    return (
        used.groupBy("topic", "s.side", "s.schema_id", "day").agg(F.count(F.lit(1)).alias("records"))
        .withColumn("known", F.col("schema_id").isin(known))
        .select("topic", "side", "schema_id", "day", "records", "known")
    )


def _errors_long(df: DataFrame, key_error: str, value_error: str) -> DataFrame:
    sides = F.array(
        F.when(F.col(key_error).isNotNull(), F.struct(F.lit("key").alias("side"), F.col(key_error).alias("reason"))),
        F.when(F.col(value_error).isNotNull(), F.struct(F.lit("value").alias("side"), F.col(value_error).alias("reason"))))
    return df.select("topic", "partition", "offset", F.explode(F.filter(sides, lambda x: x.isNotNull())).alias("e")).select(
        "topic", "partition", "offset", "e.side", "e.reason")


def decode_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Undecodable keys and values per topic, side and reason."""
    cat = C.catalog(spark, base)
    avro = decoded_ingested(spark, base, cat, distinct=False)
    jsn = decode_pairs(C.json_rows(spark, base), cat)
    # Decoded first, then copies removed: the shuffle carries only the
    # failures' coordinates and reasons.
    errors = _errors_long(avro, "key_error", "error").unionByName(_errors_long(jsn, "k_error", "v_error"))
    errors = errors.dropDuplicates(["topic", "partition", "offset", "side"])
    return errors.groupBy("topic", "side", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))


def contract_violation_summary(spark: SparkSession, base: str) -> DataFrame:
    """JSON contract violations of the transcoded topic counted by kind."""
    cat = C.catalog(spark, base)
    df = C.json_rows(spark, base).select("topic", "partition", "offset", "value")
    # Checked before copies are removed: the shuffle carries the short
    # violation lists instead of the JSON text.
    checked = dedupe_records(json_contract_column(df, cat, "value", C.value_subject(C.TRANSCODED)).drop("value"))
    kinds = checked.select(F.explode(F.when(F.col("valid"), F.array(F.lit("valid"))).otherwise(F.col("violations"))).alias("violation"))
    return kinds.groupBy("violation").agg(F.count(F.lit(1)).alias("records"))


def hot_key_report(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keys of each archive and their share."""
    df = dedupe_records(C.both_topics(spark, base).select("topic", "partition", "offset", "key"))
    totals = df.groupBy("topic").agg(F.count(F.lit(1)).alias("__total"))
    counts = df.filter(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    top = top_k_per_group(counts, "topic", [F.col("records").desc(), F.col("key").asc()], k, shard_on="key")
    # One row per topic; the join strategy is left to the runtime size check.
    return (
        top.join(totals, "topic")
        .withColumn("share", F.col("records") / F.col("__total"))
        .select("topic", "rank", "key", "records", "share")
    )


def throughput_per_minute(spark: SparkSession, base: str) -> DataFrame:
    """Records, tombstones and bytes per topic and event-time minute."""
    rows = C.both_topics(spark, base).select(
        "topic", "partition", "offset", utc_minute(F.col("timestamp")).alias("minute"),
        F.col("value").isNull().alias("tombstone"), _record_bytes().alias("bytes"))
    return minute_counts(dedupe_records(rows))


def minute_counts(rows: DataFrame) -> DataFrame:
    """Per (topic, minute): records, tombstones and bytes of narrow record rows."""
    return rows.groupBy("topic", "minute").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("tombstone").cast("long")).alias("tombstones"),
        F.sum("bytes").cast("long").alias("bytes"))


def approx_distinct_keys(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per topic and day (HyperLogLog++, fixed memory).

    A replayed copy repeats its record's key, so copies cannot change the
    distinct count and need no removal here.
    """
    df = C.both_topics(spark, base).select("topic", "timestamp", "key").filter(F.col("key").isNotNull())
    return df.groupBy("topic", utc_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("keys_est"))


def approx_value_size_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of value sizes per topic, with exact
    count and maximum."""
    lengths = C.both_topics(spark, base).select("topic", "partition", "offset", F.octet_length("value").alias("len"))
    sizes = dedupe_records(lengths).filter(F.col("len").isNotNull()).select("topic", "len")
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy)
    return sizes.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), q.alias("__q"), F.max("len").alias("max_len")
    ).select("topic", "records", F.col("__q")[0].cast("int").alias("p50"), F.col("__q")[1].cast("int").alias("p90"),
             F.col("__q")[2].cast("int").alias("p99"), F.col("max_len").cast("int"))


def approx_hot_keys(spark: SparkSession, base: str, threshold: float = 0.01, counters: int = 1999) -> DataFrame:
    """Keys holding at least ``threshold`` of a topic's records, found in one
    pass with bounded memory (Misra-Gries summaries of ``counters`` counters
    per topic and task).

    Estimates undercount by at most N / (counters + 1), N the topic's
    records; a key is reported when its estimate reaches the threshold less
    half that bound, so keys well above the threshold are always reported and
    keys well below it never are.
    """
    df = dedupe_records(C.both_topics(spark, base).select("topic", "partition", "offset", "key"))
    totals = df.groupBy("topic").agg(F.count(F.lit(1)).alias("__n"))
    est = frequent_items(df, "topic", "key", counters)
    slack = 0.5 / (counters + 1)
    # One row per topic; the join strategy is left to the runtime size check.
    return (
        est.join(totals, "topic")
        .filter(F.col("count_est") >= (F.lit(threshold) - F.lit(slack)) * F.col("__n"))
        .select("topic", "key", F.col("count_est").alias("records_est"))
    )


def sample_topic_records(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible random sample of the ingested archive's records.

    Each record is kept when a hash of its coordinates and the seed falls
    below ``fraction``; copies of a record hash alike, so the sample is taken
    before the copies are removed and only the sample is shuffled.
    """
    df = C.avro_topic(spark, base)
    u = F.pmod(F.xxhash64("topic", "partition", "offset", F.lit(seed)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return dedupe_records(df.filter(u < F.lit(fraction)))


def resume_positions(spark: SparkSession, base: str) -> DataFrame:
    """Where each consumer group resumes on every partition after a stop."""
    return latest_commits(C.commits(spark, base))


def log_ends(spark: SparkSession, base: str) -> DataFrame:
    """Greatest archived offset plus one per topic partition."""
    df = C.both_topics(spark, base)
    return df.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each group's resume position trails each partition's end."""
    pos = latest_commits(C.commits(spark, base)).select("group_id", "topic", "partition", "committed_offset")
    ends = log_ends(spark, base)
    pending = pending_counts(C.both_topics(spark, base).select("topic", "partition", "offset"), pos)
    out = pos.join(ends, ["topic", "partition"], "left").join(pending, ["group_id", "topic", "partition"], "left")
    lag = F.when(F.col("log_end").isNotNull(), F.greatest(F.col("log_end") - F.col("committed_offset"), F.lit(0)))
    return out.select("group_id", "topic", "partition", "committed_offset", "log_end", lag.alias("lag"),
                      F.coalesce(F.col("pending"), F.lit(0)).alias("pending"))


def monitor_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Per consumer group, topic and hour: records produced, read and read again,
    and how long they waited."""
    return hourly_deliveries(C.both_topics(spark, base).select("topic", "partition", "offset", "timestamp"), C.commits(spark, base))


def flag_late_records(spark: SparkSession, base: str, bound_seconds: int = 10) -> DataFrame:
    """Event-time watermark per partition and whether each record is late."""
    df = dedupe_records(C.avro_topic(spark, base).select("topic", "partition", "offset", "timestamp"))
    return flag_late(df.drop("topic"), ["partition"], bound_seconds).select("partition", "offset", "timestamp", "watermark", "late")


def key_value_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether each transcoded record's key clientID equals its value's id."""
    cat = C.catalog(spark, base)
    df = decode_pairs(C.json_rows(spark, base).select("partition", "offset", "key", "value"), cat)
    ok = F.col("key").isNotNull() & F.col("value").isNotNull() & F.col("k_error").isNull() & F.col("v_error").isNull()
    return df.filter(ok).select(
        "partition", "offset", F.col("k_client").alias("client"), F.col("k_clientID").alias("clientID"),
        F.col("v_customer_id").alias("customer_id"),
        F.coalesce(F.col("k_clientID") == F.col("v_customer_id"), F.lit(False)).alias("consistent"))


def reconcile_topics(spark: SparkSession, base: str) -> DataFrame:
    """Customers in the ingested and the transcoded topic, and where each is
    missing."""
    cat = C.catalog(spark, base)
    keys = ["topic", "partition", "offset", "customer_id"]
    avro = decoded_ingested(spark, base, cat, distinct=False).filter(
        F.col("error").isNull() & F.col("customer_id").isNotNull()).select(*keys, F.lit(1).alias("src"))
    jsn = decode_json_column(C.json_rows(spark, base), cat, "value", C.value_subject(C.TRANSCODED)).filter(
        F.col("error").isNull() & F.col("customer_id").isNotNull()).select(*keys, F.lit(2).alias("src"))
    # Decoded first, then copies removed on narrow rows; a hot customer is
    # pre-aggregated per task before its counts meet.
    ids = avro.dropDuplicates(["topic", "partition", "offset"]).unionByName(jsn.dropDuplicates(["topic", "partition", "offset"]))
    counts = ids.groupBy("customer_id").agg(
        F.sum((F.col("src") == 1).cast("long")).alias("ingested"),
        F.sum((F.col("src") == 2).cast("long")).alias("transcoded"))
    status = (F.when((F.col("ingested") > 0) & (F.col("transcoded") > 0), F.lit("both"))
              .when(F.col("ingested") > 0, F.lit("ingested_only")).otherwise(F.lit("transcoded_only")))
    return counts.withColumn("status", status)


def partition_assignment_check(spark: SparkSession, base: str, partitions: int = C.TOPIC_PARTITIONS) -> DataFrame:
    """Per topic partition of both archives: keyed records, and how many sit
    in a different partition than the default producer partitioner would
    choose from their key bytes (copies of a record count once)."""
    from ..functions.partitioner import key_partition

    df = dedupe_records(C.both_topics(spark, base).select("topic", "partition", "offset", "key")).filter(F.col("key").isNotNull())
    target = key_partition(F.col("key"), partitions)
    return df.withColumn("target", target).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("keyed"),
        F.sum((F.col("target") != F.col("partition")).cast("long")).alias("misplaced"))

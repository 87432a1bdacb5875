"""Which records each consumer group read, how often, and when first.

A commit says that the group has read the offsets from its last commit up to this
one. Offsets are cut at every commit and into slices of fixed size. The records
between two cuts were read alike by each group, so they are counted once, and only
these counts meet the commits. A read that spans many cuts, as after a reset, meets
them as a few large blocks of offsets, not one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize

LOG = ["topic", "partition"]
# Offsets in a slice. A slice is one task's ordered work.
SLICE = 1 << 14
HOUR = 3_600_000_000
# Block sizes, as powers of two: each block holds eight of the next smaller size.
BLOCKS = range(0, 63, 3)


def _slice(offset: Column) -> Column:
    return F.floor(offset / F.lit(SLICE))


def reads(commits: DataFrame) -> DataFrame:
    """What each commit says was read: group_id, topic, partition, start, end
    (exclusive) and at. A group's first commit on a partition, and one that goes
    back, read nothing."""
    group = ["group_id", *LOG]
    rows = commits.select(*group, "committed_at", "committed_offset", F.floor(F.unix_micros("committed_at") / F.lit(24 * HOUR)).alias("day"))
    # Ordered within days; each day then hands its last commit to the next one.
    within = F.lag("committed_offset").over(Window.partitionBy(*group, "day").orderBy("committed_at", "committed_offset"))
    last = F.max(F.struct("committed_at", "committed_offset"))["committed_offset"]
    days = rows.groupBy(*group, "day").agg(last.alias("last"))
    days = days.select(*group, "day", F.lag("last").over(Window.partitionBy(*group).orderBy("day")).alias("before"))
    found = rows.withColumn("within", within).join(days, [*group, "day"])
    found = found.select(*group, F.coalesce("within", "before").alias("start"), F.col("committed_offset").alias("end"), F.col("committed_at").alias("at"))
    return found.filter(F.col("end") > F.col("start"))


def _stretches(records: DataFrame, cuts: DataFrame) -> DataFrame:
    """Distinct records between two cuts and in one hour: their number, the sum of
    their microseconds after the hour, and the earliest."""
    rows = records.select(*LOG, "offset", F.unix_micros("timestamp").alias("time"), F.lit(False).alias("cut"))
    rows = rows.unionByName(cuts.select(*LOG, "offset", F.lit(None).cast("long").alias("time"), F.lit(True).alias("cut")))
    rows = rows.withColumn("slice", _slice(F.col("offset"))).repartition(*LOG, "slice")
    offsets = rows.groupBy(*LOG, "slice", "offset").agg(F.min("time").alias("time"), F.max("cut").alias("cut"))
    so_far = Window.partitionBy(*LOG, "slice").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    start = F.coalesce(F.last(F.when(F.col("cut"), F.col("offset")), ignorenulls=True).over(so_far), F.col("slice") * F.lit(SLICE))
    found = offsets.withColumn("from", start).filter(F.col("time").isNotNull())
    hour = F.col("time") - F.pmod("time", F.lit(HOUR))
    return found.groupBy(*LOG, "slice", "from", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.pmod("time", F.lit(HOUR))).alias("past_hour"), F.min("time").alias("earliest"))


def _blocks(done: DataFrame) -> DataFrame:
    """How often, and when first, each group read a whole block of offsets.

    Every read is cut into the largest blocks that fit, so each of its offsets is in
    one of them and their number grows with the logarithm of its length.
    """
    start, end = F.col("start"), F.col("end")
    parts = []
    for bits in BLOCKS:
        low, high = -F.shiftright(-start, bits), F.shiftright(end, bits)
        # What the next larger blocks take, counted in blocks of this size.
        taken = -F.shiftright(-start, bits + 3) * 8, F.shiftright(end, bits + 3) * 8
        larger = (taken[0] < taken[1]) if bits < BLOCKS[-1] else F.lit(False)
        for first, stop in ((low, F.when(larger, taken[0]).otherwise(high)), (F.when(larger, taken[1]).otherwise(high), high)):
            parts.append(F.struct(F.lit(bits).alias("bits"), first.alias("first"), stop.alias("stop")))
    parts = F.explode(F.filter(F.array(*parts), lambda p: p["first"] < p["stop"]))
    found = done.select("group_id", *LOG, "at", parts.alias("part"))
    found = found.select("group_id", *LOG, "at", "part.bits", F.explode(F.sequence("part.first", F.col("part.stop") - 1)).alias("block"))
    return found.groupBy("group_id", *LOG, "bits", "block").agg(F.count(F.lit(1)).alias("times"), F.min("at").alias("first"))


def _times_read(places: DataFrame, done: DataFrame) -> DataFrame:
    """How often, and when first, each group read the offset ``from`` of each place."""
    around = F.array(*[F.struct(F.lit(bits).alias("bits"), F.shiftright("from", bits).alias("block")) for bits in BLOCKS])
    around = places.select(*LOG, "from", F.explode(around).alias("around")).select(*LOG, "from", "around.*")
    return around.join(_blocks(done), [*LOG, "bits", "block"]).groupBy("group_id", *LOG, "from").agg(
        F.sum("times").alias("times"), F.unix_micros(F.min("first")).alias("first"))


def hourly_deliveries(records: DataFrame, commits: DataFrame) -> DataFrame:
    """For each group, topic of its commits and UTC hour of the topic's records: how
    many there are, how many the group read, how often in all, and the mean and
    greatest seconds from a record's timestamp to the first time it was read."""
    done = reads(commits)
    cuts = done.select(*LOG, F.explode(F.array("start", "end")).alias("offset")).distinct()
    # Few rows, which are needed three times; the records are read once for them.
    stretches = materialize(_stretches(records, cuts))
    each = stretches.join(_times_read(stretches.select(*LOG, "from").distinct(), done), [*LOG, "from"])
    waited = (F.col("first") - F.col("hour")).cast("decimal(20,0)") * F.col("records") - F.col("past_hour")
    delivered = each.groupBy("group_id", "topic", "hour").agg(
        F.sum("records").alias("delivered"), F.sum(F.col("records") * F.col("times")).alias("reads"),
        F.sum(waited).cast("double").alias("waited"), F.max(F.col("first") - F.col("earliest")).alias("longest"))

    produced = stretches.groupBy("topic", "hour").agg(F.sum("records").alias("produced"))
    groups = commits.select("group_id", "topic").distinct()
    return produced.join(groups, "topic").join(delivered, ["group_id", "topic", "hour"], "left").select(
        "group_id", "topic", F.timestamp_micros("hour").alias("hour"), "produced",
        F.coalesce("delivered", F.lit(0)).alias("delivered"), F.coalesce("reads", F.lit(0)).alias("reads"),
        (F.col("waited") / F.col("delivered") / 1e6).alias("avg_delay"), (F.col("longest") / 1e6).alias("max_delay"))

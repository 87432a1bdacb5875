"""As-of joins: for each event the latest earlier state of its key.

A window over each key would sort all events of a hot key in one task. Time is
therefore cut into slices. Inside a slice a window finds the latest state; what
an event needs from before its slice travels through a table with one row for
each key and slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 60


def latest_before(events: DataFrame, states: DataFrame, key: str, time: str, order: list[str], carry: list[str],
                  slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add to each event the ``carry`` columns of its key's latest state.

    A state counts for events at its own ``time`` and later; among several the
    greatest (time, ``order``) wins. Events without a key or an earlier state keep
    null in the new columns, whose names must not be among those of ``events``.
    States without a key or time count for nothing; repeated ones change nothing.
    Both inputs are read twice, so write an expensive one first.
    """
    cell = F.floor(F.unix_micros(time) / F.lit(slice_seconds * 1_000_000)).alias("__slice")
    known = states.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
    known = known.select(F.col(key).alias("__key"), F.col(time).alias("__time"), cell, F.struct(*dict.fromkeys([time, *order, *carry])).alias("__state"))
    asked = events.select(F.col(key).alias("__key"), F.col(time).alias("__time"), cell, F.struct(*events.columns).alias("__event"))

    both = known.withColumn("__event", F.lit(None).cast(asked.schema["__event"].dataType)).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("__key", "__slice").orderBy("__time", F.col("__event").isNotNull(), "__state").rowsBetween(Window.unboundedPreceding, 0)
    near = both.withColumn("__state", F.last("__state", ignorenulls=True).over(so_far)).filter(F.col("__event").isNotNull())

    slices = known.groupBy("__key", "__slice").agg(F.max("__state").alias("__last"))
    needed = asked.filter(F.col("__key").isNotNull()).select("__key", "__slice").distinct()
    slices = slices.join(needed, ["__key", "__slice"], "full")
    earlier = Window.partitionBy("__key").orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("__key", "__slice", F.last("__last", ignorenulls=True).over(earlier).alias("__before"))
    found = near.join(slices, ["__key", "__slice"], "left").withColumn("__state", F.coalesce("__state", "__before"))
    return found.select("__event.*", *[F.col(f"__state.{c}").alias(c) for c in carry])

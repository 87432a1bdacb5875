"""Validity runs: consecutive events of a key with unchanged attributes.

A plain window over each key would sort all of a key's events in one task,
and one customer may hold a large share of all events. Events are therefore
cut into (key, time slice) cells, and runs are found inside each cell. Only the
first and the last run of a cell can go on in another cell, so these alone meet
in a window per key, which sees at most two rows per slice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .materialize import materialize

SLICE_SECONDS = 60


def _joined(rows: DataFrame, group: list[str], ts: str, order: list[str], attrs: list[str]) -> DataFrame:
    """``rows`` of each ``group``, with neighbours of equal ``attrs`` made one.

    A row stands for ``events`` events from ``ts`` on. Its ``valid_to`` is null
    unless a row that is not among ``rows`` follows it; then nothing is joined
    to it. The result's ``__before`` counts the group's events before the row.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    # Single columns, not a struct of them: Spark would build that before the shuffle.
    rows = rows.withColumns({f"__prev_{c}": F.lag(c).over(w) for c in ["valid_to", *attrs]} | {
        "__before": F.coalesce(F.sum("events").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "__all": F.sum("events").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    unchanged = reduce(lambda x, y: x & y, [F.col(a).eqNullSafe(F.col(f"__prev_{a}")) for a in attrs])
    starts = rows.filter((F.col("__before") == 0) | F.col("__prev_valid_to").isNotNull() | ~unchanged)
    # When the run before this one ended.
    starts = starts.withColumn("__end", F.coalesce("__prev_valid_to", ts))
    return starts.select(
        *group, ts, *attrs, "__before", F.lead("__end").over(w).alias("valid_to"),
        (F.coalesce(F.lead("__before").over(w), F.col("__all")) - F.col("__before")).alias("events"))


def validity_runs(events: DataFrame, key: str, ts: str, order: list[str], attrs: list[str],
                  slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per run of events of ``key`` (in ``order``, which starts with
    ``ts``) whose ``attrs`` are equal, nulls equal: key, attrs, valid_from,
    valid_to (the next run's valid_from, null for the last) and events. Events
    without a key or time are left out."""
    e = events.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()).select(
        key, *order, *attrs, F.floor(F.unix_micros(F.col(ts)) / F.lit(slice_seconds * 1_000_000)).alias("__s"),
        F.lit(None).cast("timestamp").alias("valid_to"), F.lit(1).cast("long").alias("events"))
    # Two branches below read the runs of the cells; write them once.
    runs = materialize(_joined(e, [key, "__s"], ts, order, attrs).withColumnRenamed("__before", "__place"))
    at_edge = (F.col("__place") == 0) | F.col("valid_to").isNull()
    across = _joined(runs.filter(at_edge), [key], ts, ["__s", "__place"], attrs)
    columns = [key, *attrs, F.col(ts).alias("valid_from"), "valid_to", "events"]
    return runs.filter(~at_edge).select(*columns).unionByName(across.select(*columns))

"""A keyed table that a stream keeps merged.

Each batch writes one run. Runs merge like carries in a binary count: batch 1
takes in the run of batch 0, batch 3 those of batches 1 and 2, and so on. After
``n`` batches the table is in as many runs as ``n`` has binary ones, and a row is
rewritten at most once for each doubling of ``n``. So neither a read nor a batch
goes through all earlier batches, and few batches rewrite much of the table.

Which runs a batch reads follows from its number alone, and they never change: a
replayed batch writes the same run again. Runs that are not in ``live_runs`` any
more serve only replays, and may be deleted once a later batch is committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.files import BATCH_COLUMN, batch_dir, read_batches, write_batch

RUNS, DONE = "runs", "done"


def live_runs(batches: int) -> list[int]:
    """The batches whose runs make up the table after ``batches`` batches, newest first."""
    runs = []
    while batches:
        runs.append(batches - 1)
        batches &= batches - 1
    return runs


def _read_runs(spark: SparkSession, path: str, runs: list[int]) -> DataFrame:
    return spark.read.parquet(*[batch_dir(f"{path}/{RUNS}", run) for run in runs])


def merge_batch(changes: DataFrame, path: str, batch_id: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Add a batch's rows to the table under ``path``.

    ``merge`` reduces rows to one for each key. Applied to its own results it must
    give what it gives for all rows at once. Rows that mark a deletion have to stay,
    or an older row that arrives later would bring the key back.
    """
    spark = changes.sparkSession
    taken_in = sorted(set(live_runs(batch_id)) - set(live_runs(batch_id + 1)))
    if taken_in:
        changes = changes.unionByName(_read_runs(spark, path, taken_in))
    write_batch(merge(changes), f"{path}/{RUNS}", batch_id)
    # From here on readers use the new run.
    write_batch(spark.range(1), f"{path}/{DONE}", batch_id)


def read_merged(spark: SparkSession, path: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """One row for each key, rows that mark a deletion included."""
    last = read_batches(spark, f"{path}/{DONE}").agg(F.max(BATCH_COLUMN)).first()[0]
    return merge(_read_runs(spark, path, live_runs(last + 1)))

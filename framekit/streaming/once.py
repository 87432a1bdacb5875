"""Writing each topic record once, however often and in how many batches its copies arrive.

A stream keeps the offsets that each batch brought in a folder beside its output.
A batch looks only at those of earlier batches, so when it is replayed it finds
the same records new and writes the same rows again in place of the first ones.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.decode import dedupe_records
from ..operators.seen import offset_bitmaps, without_seen
from ..sinks.files import read_batches, write_batch


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the batches before ``batch_id`` wrote under ``path``; None where nothing was."""
    try:
        return read_batches(spark, path).filter(F.col("batch_id") < F.lit(int(batch_id)))
    except AnalysisException:
        return None


def first_copies(batch: DataFrame, memory: str, batch_id: int) -> DataFrame:
    """One row for each record of the batch that no earlier batch brought."""
    rows = dedupe_records(batch)
    seen = earlier_batches(batch.sparkSession, memory, batch_id)
    return rows if seen is None else without_seen(rows, seen)


def remember(batch: DataFrame, memory: str, batch_id: int) -> None:
    """Keep the batch's offsets; to be called when its rows are written."""
    write_batch(offset_bitmaps(batch), memory, batch_id)

"""Batch writers for the archive maintenance jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_deduplicated(df: DataFrame, path: str) -> None:
    """Write one row per topic record of an archive. Running the job again on
    its own output writes the same rows."""
    from ..operators.decode import dedupe_records

    dedupe_records(df).write.mode("overwrite").partitionBy("partition").parquet(path)


def fail_on_first(quarantined: DataFrame, topic: str) -> None:
    """Stop the job if any record of ``topic`` failed, with the coordinates, side
    and reason of the first one of a partition in the error."""
    first = quarantined.groupBy("partition").agg(F.min(F.struct("offset", "side", "reason")).alias("f")).select("partition", "f.*")
    msg = F.format_string("undecodable %s of topic %s at partition %d offset %d: %s", F.col("side"), F.lit(topic), F.col("partition"), F.col("offset"), F.col("reason"))
    first.select(F.raise_error(msg).alias("failed")).write.format("noop").mode("overwrite").save()


def write_quarantine(quarantined: DataFrame, path: str, fail_fast: bool = False, topic: str = "ingested") -> None:
    """Write the quarantine table of (partition, offset, side, reason, raw),
    or with ``fail_fast`` stop at the first failing record instead."""
    if fail_fast:
        fail_on_first(quarantined, topic)
        return
    quarantined.write.mode("overwrite").parquet(path)


def write_json_lines(lines: DataFrame, quarantined: DataFrame, out: str) -> None:
    """Export ``line`` as text files, one line per record, and the records
    that could not be decoded as a quarantine table beside them."""
    lines.select("line").write.mode("overwrite").text(os.path.join(out, "lines"))
    quarantined.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))

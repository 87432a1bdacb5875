"""Which offsets of a topic have been seen, as bitmaps.

An offset is one bit, so a memory of a whole topic takes an eighth of a byte for
each record (less where it is compressed), and bitmaps of different batches merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOG = ["topic", "partition"]


def offset_bitmaps(records: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Bitmaps of the records' offsets: ``keys`` (topic and partition unless
    given), ``bucket`` and ``bits``, one row for each 32,768 offsets."""
    bits = F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")
    return records.groupBy(*(keys or LOG), F.bitmap_bucket_number("offset").alias("bucket")).agg(bits)


def without_seen(records: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The records whose offsets are in none of ``bitmaps``; an offset may be in several."""
    rows = records.withColumn("bucket", F.bitmap_bucket_number("offset"))
    touched = bitmaps.join(rows.select(*LOG, "bucket").distinct(), [*LOG, "bucket"], "left_semi")
    merged = touched.groupBy(*LOG, "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    place = F.bitmap_bit_position("offset")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    seen = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.join(merged, [*LOG, "bucket"], "left").filter(~seen).select(*records.columns)

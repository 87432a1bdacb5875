"""Jobs that keep archived topics in order: strict reading, erasure and restores."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import binary as B
from ..operators import offsets as O
from ..operators.decode import decode_avro_column, decode_string_column, dedupe_records
from ..sources import ENVELOPE_COLUMNS
from . import common as C
from .decoding import decode_pairs, quarantine_undecodable

# The customers that an erasure without a list of its own concerns.
DEFAULT_ERASED = (418230967, -1)
# The ids that another registry gave to schemas 101 to 105.
DEFAULT_NEW_IDS = {101: 1, 102: 2, 103: 3, 104: 4, 105: 5}


def first_failures(spark: SparkSession, base: str) -> DataFrame:
    """The record at which a strict reader of each ingested partition stops:
    its first one with an undecodable key or value, the key counting first."""
    first = F.min(F.struct("offset", "side", "reason")).alias("first")
    return quarantine_undecodable(spark, base).groupBy("partition").agg(first).select("partition", "first.*")


def _concerns(ids: Sequence[int], numbers: list[str], texts: list[str]) -> Column:
    """Whether a number column, a text column or a ``recKey`` header names one of ``ids``."""
    names = [str(int(i)) for i in ids]
    tests = [F.col(c).isin([int(i) for i in ids]) for c in numbers] + [F.col(c).isin(names) for c in texts]
    tests.append(F.exists("headers", lambda h: (h["key"] == "recKey") & h["value"].isin([bytearray(n.encode()) for n in names])))
    out = F.lit(False)
    for test in tests:
        out = out | F.coalesce(test, F.lit(False))
    return out


def _marked(spark: SparkSession, base: str, ids: Sequence[int]) -> list[DataFrame]:
    """Both archives with ``erase`` (the record concerns one of ``ids``) and
    ``unread`` (its value fails to decode)."""
    cat = C.catalog(spark, base)
    avro = decode_string_column(C.avro_rows(spark, base), cat, "key", "k_")
    avro = decode_avro_column(avro, cat, "value", C.value_subject(C.INGESTED)).withColumn("k_raw", B.utf8_text(F.col("key")))
    avro = avro.withColumns({"erase": _concerns(ids, ["customer_id"], ["k_raw", "k_value"]), "unread": F.col("error").isNotNull()})
    pairs = decode_pairs(C.json_rows(spark, base), cat)
    pairs = pairs.withColumns({"erase": _concerns(ids, ["v_customer_id", "k_clientID"], []), "unread": F.col("v_error").isNotNull()})
    return [df.select(*ENVELOPE_COLUMNS, "erase", "unread") for df in (avro, pairs)]


def erased_records(spark: SparkSession, base: str, ids: Sequence[int] = DEFAULT_ERASED) -> DataFrame:
    """Coordinates of the records of both topics that concern the customers
    ``ids``: by their value, their key or a ``recKey`` header."""
    avro, pairs = _marked(spark, base, ids)
    return avro.unionByName(pairs).filter("erase").select("topic", "partition", "offset").distinct()


def write_without(spark: SparkSession, base: str, out: str, ids: Sequence[int]) -> None:
    """Write both archives without the records of ``ids``, and beside them the
    kept records that can't be read (``out/review``), which may hold more."""
    for name, rows in zip((C.AVRO_TOPIC_TABLE, C.JSON_TOPIC_TABLE), _marked(spark, base, ids)):
        kept = rows.filter(~F.col("erase"))
        kept.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(os.path.join(out, f"{name}.parquet"))
        kept.filter("unread").select("topic", "partition", "offset").distinct().write.mode("overwrite").parquet(os.path.join(out, "review", name))


def _with_new_id(b: Column, ids: Mapping[int, int]) -> Column:
    """``b`` with the schema id of its frame replaced; other bytes stay as they are."""
    out = b
    for old, new in ids.items():
        framed = (B.frame_magic(b) == B.MAGIC_BYTE) & (B.frame_schema_id(b) == int(old))
        out = F.when(framed, F.concat(B.header_lit(new), B.frame_payload(b))).otherwise(out)
    return out


def restored_records(spark: SparkSession, base: str, ids: Mapping[int, int] | None = None) -> DataFrame:
    """Both topics as they go into empty ones: offsets from 0 without gaps, and
    frames that name the schema ids of the new registry (``ids``: old to new)."""
    ids = DEFAULT_NEW_IDS if ids is None else ids
    records = dedupe_records(C.both_topics(spark, base)).withColumn("log", F.struct("topic", "partition"))
    return O.next_offsets(records, "log", ["offset"]).select(
        "topic", "partition", "offset", F.col("next_offset").alias("new_offset"),
        _with_new_id(F.col("key"), ids).alias("key"), _with_new_id(F.col("value"), ids).alias("value"),
        "timestamp", "timestampType", "headers")


def restored_positions(spark: SparkSession, base: str) -> DataFrame:
    """Each consumer group's position in the restored topics: the number of
    records before the one at which it would resume."""
    records = C.both_topics(spark, base).select("topic", "partition", "offset").distinct()
    positions = O.resume_positions(C.commits(spark, base)).select("group_id", "topic", "partition", "committed_offset")
    sizes = records.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("size"))
    pending = O.pending_counts(records, positions).join(sizes, ["topic", "partition"], "left")
    return pending.select("group_id", "topic", "partition", (F.coalesce("size", F.lit(0)) - F.col("pending")).alias("position"))

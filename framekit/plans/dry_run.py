"""Trying a schema on all archived values before it is registered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import binary as B
from ..functions.avro_fit import OK, fit, reads_some
from ..functions.avro_schema import parse
from ..operators.decode import dedupe_records
from . import common as C

# The change that is tried unless the caller gives another: wider ids, a tier that
# can't be null, and last names under a new name.
DEFAULT_CANDIDATE = """{"type": "record", "name": "CustomerRecord", "fields": [
  {"name": "customer_id", "type": "long"},
  {"name": "tier", "type": "string", "default": "none"},
  {"name": "family_name", "type": "string", "aliases": ["last_name"]},
  {"name": "first_name", "type": "string"}]}"""


def reading_outcomes(spark: SparkSession, base: str, candidate: str = DEFAULT_CANDIDATE) -> DataFrame:
    """Each ingested record with a value, and what a reader with the schema
    ``candidate`` would make of it: topic, partition, offset, timestamp, schema_id
    and outcome. The outcome is ok or the first that applies of short_frame,
    bad_magic, unknown_schema, incompatible_schema (no value of the writer's schema
    can be read), bad_payload and incompatible_value (this one can't)."""
    reader, writers = parse(candidate), C.catalog(spark, base).avro_writers()
    some = {i: w for i, w in writers.items() if reads_some(w, reader)}
    value = F.col("value")
    rows = C.avro_rows(spark, base).filter(value.isNotNull()).select("topic", "partition", "offset", "timestamp", "value")
    known = F.when(~F.col("schema_id").isin(list(some)), "incompatible_schema")
    rows = rows.withColumn("schema_id", B.frame_schema_id(value)).withColumn("outcome", F.coalesce(B.frame_status(value, list(writers)), known))
    judged = fit(F.when(F.col("outcome").isNull(), B.frame_payload(value)), F.col("schema_id"), some, reader)
    rows = rows.withColumn("judged", judged).withColumn("outcome", F.coalesce("outcome", "judged"))
    return dedupe_records(rows.select("topic", "partition", "offset", "timestamp", "schema_id", "outcome"))


def unreadable_records(spark: SparkSession, base: str, candidate: str = DEFAULT_CANDIDATE) -> DataFrame:
    """The records that ``candidate`` can't read, with the reason."""
    return reading_outcomes(spark, base, candidate).filter(F.col("outcome") != OK)


def dry_run_schema_change(spark: SparkSession, base: str, candidate: str = DEFAULT_CANDIDATE) -> DataFrame:
    """How many archived values ``candidate`` could and could not read, by the
    schema that they were written under, and from when to when. Registers nothing."""
    return reading_outcomes(spark, base, candidate).groupBy("schema_id", "outcome").agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at"))

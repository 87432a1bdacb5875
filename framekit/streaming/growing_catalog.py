"""Decoding a topic while its schemas are still being registered.

The catalog is read anew with each batch, and a new file in its folder starts a
batch by itself. Records whose schema isn't known yet are kept as they are, and
decoded in the first batch that knows it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import binary as B
from ..operators.decode import decode_avro_column
from ..plans import common as C
from ..sinks.files import read_batches, write_batch
from ..sources import ENVELOPE, ENVELOPE_COLUMNS, load_catalog, read_archive_stream
from ..sources.catalog import read_catalog_stream, read_catalog_table
from .once import earlier_batches, first_copies, remember

RAW = ["topic", "partition", "offset", "timestamp", "value"]


def _known_at(spark: SparkSession, catalog_path: str) -> DataFrame:
    """When each Avro schema id was first registered."""
    avro = read_catalog_table(spark, catalog_path).filter((F.upper("schema_type") == "AVRO") & F.col("schema_id").isNotNull())
    return avro.groupBy(F.col("schema_id").alias("frame_id")).agg(F.min("registered_at").alias("known_at"))


def follow_schemas(spark: SparkSession, source: str, catalog_path: str, out: str, checkpoint: str, *,
                   topic: str = C.INGESTED, available_now: bool = False, max_files: int | None = None) -> StreamingQuery:
    """Decode the values of ``topic`` under its latest schema, each record once.

    Decoded records go to ``out/main``, undecodable ones to ``out/quarantine``;
    those of unknown schemas wait in ``out/waiting``, where they stay if their
    schema is never registered. ``waited`` tells records that were older than
    their schema, and ``known_at`` when it was registered.
    """
    from .jobs import _start

    records = read_archive_stream(spark, source, max_files)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ENVELOPE.fields]
    stream = records.select(*ENVELOPE_COLUMNS).unionByName(read_catalog_stream(spark, catalog_path).select(*nothing))
    memory, waiting, schemas = (os.path.join(out, name) for name in ("offsets", "waiting", "schemas"))

    def process(batch: DataFrame, batch_id: int) -> None:
        cat = load_catalog(spark, catalog_path)
        batch = batch.filter(F.col("partition").isNotNull()).select(*RAW).persist()
        ids = sorted(cat.avro_writers())
        rows = first_copies(batch, memory, batch_id)
        old = earlier_batches(spark, waiting, batch_id)
        if old is not None:
            before = {r.schema_id for r in earlier_batches(spark, schemas, batch_id).select("schema_id").distinct().collect()}
            rows = rows.unionByName(old.filter(F.col("frame_id").isin([i for i in ids if i not in before])).select(*RAW))
        framed = (F.octet_length("value") >= 5) & (B.frame_magic(F.col("value")) == B.MAGIC_BYTE)
        rows = rows.withColumn("frame_id", F.when(framed, B.frame_schema_id(F.col("value"))))
        rows = rows.join(_known_at(spark, catalog_path), "frame_id", "left")
        rows = rows.withColumn("waited", F.col("frame_id").isNotNull() & (F.col("known_at").isNull() | (F.col("known_at") > F.col("timestamp"))))
        decoded = decode_avro_column(rows, cat, "value", C.value_subject(topic)).persist()
        try:
            unknown = F.coalesce(F.col("error") == "unknown_schema", F.lit(False))
            write_batch(decoded.filter(F.col("error").isNull()).drop("value", "error", "frame_id"), os.path.join(out, "main"), batch_id)
            write_batch(decoded.filter(F.col("error").isNotNull() & ~unknown).select(*RAW, "schema_id", "known_at", "waited", "error"),
                        os.path.join(out, "quarantine"), batch_id)
            write_batch(decoded.filter(unknown).select(*RAW, "frame_id"), waiting, batch_id)
            write_batch(spark.createDataFrame([(i,) for i in ids], "schema_id int"), schemas, batch_id)
            remember(batch, memory, batch_id)
        finally:
            decoded.unpersist()
            batch.unpersist()

    return _start(stream, process, checkpoint, available_now)


def read_decoded(spark: SparkSession, out: str) -> DataFrame:
    """All decoded records. Fields that came with a later schema version are null
    in records decoded before it."""
    return spark.read.option("mergeSchema", "true").parquet(os.path.join(out, "main")).drop("batch_id")


def read_waiting(spark: SparkSession, out: str) -> DataFrame:
    """Records whose schema is still unknown, with that as their error."""
    known = read_batches(spark, os.path.join(out, "schemas")).select(F.col("schema_id").alias("frame_id")).distinct()
    rows = read_batches(spark, os.path.join(out, "waiting")).drop("batch_id").join(known, "frame_id", "left_anti")
    return rows.select(*RAW, F.col("frame_id").alias("schema_id"), F.lit("unknown_schema").alias("error"))


def read_recovered(spark: SparkSession, out: str) -> DataFrame:
    """All records that were older than their schema: decoded, or with the reason why not."""
    main = read_decoded(spark, out).filter("waited").drop("waited")
    bad = read_batches(spark, os.path.join(out, "quarantine")).filter("waited").drop("batch_id", "waited", "value")
    return main.unionByName(bad, allowMissingColumns=True).unionByName(read_waiting(spark, out).drop("value"), allowMissingColumns=True)

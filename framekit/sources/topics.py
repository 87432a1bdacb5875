"""Readers for archived topics, landed request bodies and committed offsets.

An archived topic is a parquet table in the envelope a topic reader produces.
Every reader declares its schema, so nothing is inferred from the files, and
the same reader serves batch jobs and Structured Streaming queries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("edge_node", T.StringType()),
])

COMMITS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("metadata", T.StringType()),
])


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Is ``path`` one file, on whichever file system it is?"""
    found = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(found) == 1 and found[0][0].rstrip("/").endswith(path.split(":", 1)[-1].lstrip("/"))


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """A file stream over ``path``: a folder of parquet files, or one file,
    which is read through its folder with a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    if _is_file(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An archived topic as a batch DataFrame in the envelope schema."""
    return _read(spark, path, ENVELOPE)


def read_archive_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """An archived topic as a stream of raw records in the envelope schema."""
    return file_stream(spark, path, ENVELOPE, max_files)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Landed request bodies."""
    return _read(spark, path, REQUESTS)


def read_requests_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed request bodies as a stream."""
    return file_stream(spark, path, REQUESTS, max_files)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Committed consumer-group offsets."""
    return _read(spark, path, COMMITS)

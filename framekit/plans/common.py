"""Names shared by the jobs: topics, subjects and table locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import spread, tune_session
from ..sources import load_catalog, read_archive, read_commits, read_requests, table_path
from ..sources.catalog import SchemaCatalog

INGESTED = "ingested"
TRANSCODED = "transcoded"
RELAYED = "relayed"

AVRO_TOPIC_TABLE = "avro_topic"
JSON_TOPIC_TABLE = "json_topic"
REQUESTS_TABLE = "request_bodies"
COMMITS_TABLE = "offset_commits"
CATALOG_TABLE = "schema_catalog"

# The client name the transcoder puts in every record key unless told otherwise.
DEFAULT_CLIENT = "acme"

# The number of partitions of each topic.
TOPIC_PARTITIONS = 3


def key_subject(topic: str) -> str:
    return f"{topic}-key"


def value_subject(topic: str) -> str:
    return f"{topic}-value"


def catalog(spark: SparkSession, base: str) -> SchemaCatalog:
    tune_session(spark)
    return load_catalog(spark, table_path(base, CATALOG_TABLE))


def avro_topic(spark: SparkSession, base: str) -> DataFrame:
    """The archive of the ingested topic (Avro values, string keys)."""
    return read_archive(spark, table_path(base, AVRO_TOPIC_TABLE))


def json_topic(spark: SparkSession, base: str) -> DataFrame:
    """The archive of the transcoded topic (JSON values, Avro record keys)."""
    return read_archive(spark, table_path(base, JSON_TOPIC_TABLE))


def avro_rows(spark: SparkSession, base: str) -> DataFrame:
    """The ingested archive for a per-row job with no shuffle of its own:
    spread over the cores when it arrives in fewer splits."""
    return spread(avro_topic(spark, base))


def json_rows(spark: SparkSession, base: str) -> DataFrame:
    """The transcoded archive for a per-row job with no shuffle of its own."""
    return spread(json_topic(spark, base))


def requests(spark: SparkSession, base: str) -> DataFrame:
    tune_session(spark)
    return spread(read_requests(spark, table_path(base, REQUESTS_TABLE)))


def commits(spark: SparkSession, base: str) -> DataFrame:
    return read_commits(spark, table_path(base, COMMITS_TABLE))


def both_topics(spark: SparkSession, base: str) -> DataFrame:
    """Both archives as one envelope DataFrame; ``topic`` tells them apart."""
    return avro_topic(spark, base).unionByName(json_topic(spark, base))

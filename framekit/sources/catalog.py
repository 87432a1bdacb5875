"""The schema catalog: registered schemas by id, subject and version.

The catalog is a registry, one row per subject version, and does not grow with
the data. A plan needs its schemas while it is being built (they become Column
expressions), so the catalog's distinct rows are read on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..functions import avro_schema as A
from ..functions.json_binding import JsonRecordSchema, parse_json_schema
from .topics import file_stream

CATALOG = T.StructType([
    T.StructField("schema_id", T.IntegerType()),
    T.StructField("subject", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("schema_type", T.StringType()),
    T.StructField("schema_text", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])


@dataclass(frozen=True)
class Entry:
    schema_id: int
    subject: str
    version: int
    schema_type: str
    schema_text: str


class SchemaCatalog:
    """Driver-side view of the registry used to build decoding plans."""

    def __init__(self, entries: list[Entry]):
        self.entries = [
            Entry(e.schema_id, e.subject, e.version, (e.schema_type or "").upper(), e.schema_text)
            for e in entries if e.schema_id is not None
        ]
        self._parsed: dict[int, object] = {}
        for e in self.entries:
            if e.schema_type == "AVRO" and e.schema_id not in self._parsed:
                try:
                    self._parsed[e.schema_id] = A.parse(e.schema_text)
                except A.SchemaError:
                    pass

    def avro_writers(self) -> dict[int, object]:
        """Every id registered as a parsable Avro schema, with its schema."""
        return dict(self._parsed)

    def json_ids(self) -> list[int]:
        return sorted({e.schema_id for e in self.entries if e.schema_type == "JSON"})

    def versions(self, subject: str) -> list[Entry]:
        return sorted((e for e in self.entries if e.subject == subject), key=lambda e: e.version)

    def resolve(self, subject: str, version: int | None = None) -> Entry:
        """The entry of ``subject`` at ``version``, or its latest version."""
        vs = self.versions(subject)
        if not vs:
            raise KeyError(f"subject {subject!r} is not registered")
        if version is None:
            return vs[-1]
        for e in vs:
            if e.version == version:
                return e
        raise KeyError(f"subject {subject!r} has no version {version}")

    def avro_schema(self, schema_id: int):
        if schema_id not in self._parsed:
            raise KeyError(f"schema {schema_id} is not a parsable Avro schema")
        return self._parsed[schema_id]

    def json_schema(self, schema_id: int) -> JsonRecordSchema:
        for e in self.entries:
            if e.schema_id == schema_id and e.schema_type == "JSON":
                return parse_json_schema(e.schema_text)
        raise KeyError(f"schema {schema_id} is not a JSON schema")


def read_catalog_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG).parquet(path)


def read_catalog_stream(spark: SparkSession, path: str) -> DataFrame:
    """Registered schemas as they arrive in the catalog's folder."""
    return file_stream(spark, path, CATALOG, None)


def load_catalog(spark: SparkSession, path: str) -> SchemaCatalog:
    """Read the registry table at ``path`` into a SchemaCatalog."""
    df = read_catalog_table(spark, path).select("schema_id", "subject", "version", "schema_type", "schema_text")
    rows = df.distinct().toLocalIterator()
    return SchemaCatalog([Entry(r.schema_id, r.subject, r.version, r.schema_type, r.schema_text) for r in rows])

"""Publishing whole tables as topics of framed Avro records.

A table's Avro schema comes from its columns, or from the caller, who may use any
Avro type: nested records, maps, enums, wider unions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import binary as B
from ..functions.avro_rows import encode_rows
from ..functions.avro_schema import parse
from ..functions.partitioner import key_partition
from ..operators.encode import avro_string_key
from ..operators.offsets import next_offsets
from ..sources import ENVELOPE, table_path
from ..sources.catalog import CATALOG, SchemaCatalog, read_catalog_table
from . import common as C

# The tables that are published unless the caller names others, with their schema ids.
DEFAULT_TABLES = {"customer": 201, "orders": 202, "events": 203, "embeddings": 204}

# Avro types of Spark's plain types. Times without a zone are taken as UTC.
PLAIN = {
    T.BooleanType: "boolean", T.ByteType: "int", T.ShortType: "int", T.IntegerType: "int", T.LongType: "long",
    T.FloatType: "float", T.DoubleType: "double", T.StringType: "string", T.BinaryType: "bytes",
    T.DateType: {"type": "int", "logicalType": "date"},
    T.TimestampType: {"type": "long", "logicalType": "timestamp-micros"},
    T.TimestampNTZType: {"type": "long", "logicalType": "timestamp-micros"},
}


def _nullable(kind: T.DataType, name: str) -> list:
    """A union of null and the Avro type of ``kind``; ``name`` is for records in it."""
    if isinstance(kind, T.StructType):
        return ["null", _record(kind, name)]
    if isinstance(kind, T.ArrayType):
        return ["null", {"type": "array", "items": _nullable(kind.elementType, name)}]
    if isinstance(kind, T.MapType) and isinstance(kind.keyType, T.StringType):
        return ["null", {"type": "map", "values": _nullable(kind.valueType, name)}]
    if type(kind) not in PLAIN:
        raise ValueError(f"{name}: {kind.simpleString()} has no Avro type here; cast the column, or give a schema")
    return ["null", PLAIN[type(kind)]]


def _record(kind: T.StructType, name: str) -> dict:
    for part in (name, *kind.names):
        if not re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", part):
            raise ValueError(f"{part!r} can't be a name in an Avro schema; rename the column")
    return {"type": "record", "name": name, "fields": [
        {"name": f.name, "type": _nullable(f.dataType, f"{name}_{f.name}"), "default": None} for f in kind.fields]}


def table_schema(columns: T.StructType, name: str) -> str:
    """Avro schema text of a table: a record of all columns, each of which may be null."""
    return json.dumps(_record(columns, name))


def with_schemas(catalog: DataFrame, schemas: Mapping[str, tuple[int, str]]) -> DataFrame:
    """The catalog table with a further version of ``<topic>-value`` for each topic of
    ``schemas``, which gives the new schema's id and text."""
    rows = [(i, C.value_subject(topic), "AVRO", text) for topic, (i, text) in schemas.items()]
    new = catalog.sparkSession.createDataFrame(rows, "schema_id int, subject string, schema_type string, schema_text string")
    before = catalog.groupBy("subject").agg(F.max("version").alias("before"))
    new = new.join(before, "subject", "left").withColumns({"version": F.coalesce("before", F.lit(0)) + 1, "registered_at": F.current_timestamp()})
    return catalog.select(CATALOG.names).unionByName(new.select(CATALOG.names))


def table_records(table: DataFrame, topic: str, schema_id: int, catalog: SchemaCatalog, schema: str | None = None,
                  partitions: int = C.TOPIC_PARTITIONS) -> DataFrame:
    """Topic records of all rows of ``table``, repeated ones repeated: topic, id,
    key, value and partition.

    The first column is the id, and as text the key; a row without one has no key
    and goes to partition 0. The value holds the fields of ``schema``, each taken
    from the column of its name, which must have the field's Spark type. Without a
    schema it holds all columns.
    """
    record = parse(schema or table_schema(table.schema, topic))
    key = avro_string_key(catalog, C.key_subject(C.INGESTED), 1, F.col(table.columns[0]).cast("string"))
    value = F.concat(B.header_lit(schema_id), encode_rows(F.struct(*[F.col(f"`{f.name}`") for f in record.fields]), record))
    rows = table.select(F.lit(topic).alias("topic"), F.col(table.columns[0]).alias("id"), key.alias("key"), value.alias("value"))
    return rows.withColumn("partition", F.coalesce(key_partition(F.col("key"), partitions), F.lit(0)))


def publish_tables(spark: SparkSession, base: str, tables: Mapping[str, int] | None = None) -> DataFrame:
    """Whole tables as records of the topics of their names."""
    catalog, out = C.catalog(spark, base), None
    for name, schema_id in (tables or DEFAULT_TABLES).items():
        records = table_records(spark.read.parquet(table_path(base, name)), name, schema_id, catalog)
        records = records.withColumn("id", F.col("id").cast("long"))
        out = records if out is None else out.unionByName(records)
    return out


def write_topics(spark: SparkSession, base: str, out: str, tables: Mapping[str, int] | None = None) -> None:
    """Write the tables' topics to new archives, ``out/TOPIC`` by partition, each
    partition in the order of ids, and the catalog with their schemas to ``out/schema_catalog``."""
    tables, schemas = tables or DEFAULT_TABLES, {}
    for name, schema_id in tables.items():
        schemas[name] = schema_id, table_schema(spark.read.parquet(table_path(base, name)).schema, name)
        # Numbering reads the rows twice, so they are encoded and written first.
        publish_tables(spark, base, {name: schema_id}).write.parquet(f"{out}/records/{name}")
        placed = next_offsets(spark.read.parquet(f"{out}/records/{name}"), "partition", ["id"]).withColumnRenamed("next_offset", "offset")
        rest = {"timestamp": F.current_timestamp(), "timestampType": F.lit(0), "headers": F.lit(None).cast(ENVELOPE["headers"].dataType)}
        placed.withColumns(rest).select(ENVELOPE.names).write.partitionBy("partition").parquet(f"{out}/{name}")
    with_schemas(read_catalog_table(spark, table_path(base, C.CATALOG_TABLE)), schemas).write.parquet(f"{out}/schema_catalog")

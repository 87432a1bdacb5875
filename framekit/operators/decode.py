"""Decoding framed keys and values of archived topics into typed columns.

Every operator is DataFrame -> DataFrame and adds columns; rows are never
dropped or reordered here, so each one serves batch and streaming plans and
composes with the others in one projection chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import binary as B
from ..functions.avro import decode_avro
from ..functions.avro_schema import Primitive
from ..functions.json_binding import bind_json, json_violations
from ..sources.catalog import SchemaCatalog

def split_frames(df: DataFrame, sides=("key", "value")) -> DataFrame:
    """One row per record and non-null side: side, length, magic, schema_id,
    payload. No check of magic or id is made."""
    parts = []
    for side in sides:
        b = F.col(side)
        parts.append(F.when(b.isNotNull(), F.struct(
            F.lit(side).alias("side"),
            F.octet_length(b).alias("length"),
            B.frame_magic(b).alias("magic"),
            B.frame_schema_id(b).alias("schema_id"),
            B.frame_payload(b).alias("payload"),
        )))
    keep = [c for c in df.columns if c not in sides]
    return (
        df.select(*keep, F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull())).alias("_frame"))
        .select(*keep, "_frame.*")
    )


def decode_avro_column(df: DataFrame, catalog: SchemaCatalog, col: str, subject: str,
                       version: int | None = None, prefix: str = "") -> DataFrame:
    """Decode framed Avro ``col`` with each row's writer schema, resolved to
    ``subject`` at ``version`` (latest when None)."""
    reader = catalog.avro_schema(catalog.resolve(subject, version).schema_id)
    return decode_avro(df, col, catalog.avro_writers(), reader, prefix)


def decode_string_column(df: DataFrame, catalog: SchemaCatalog, col: str, prefix: str) -> DataFrame:
    """Decode ``col`` as a framed Avro string. Ids whose schema is not the
    primitive string are unknown here. Adds ``{prefix}value`` and
    ``{prefix}error``."""
    string = Primitive("string")
    writers = {i: s for i, s in catalog.avro_writers().items() if s == string}
    return decode_avro(df, col, writers, string, prefix)


def decode_json_column(df: DataFrame, catalog: SchemaCatalog, col: str, subject: str,
                       version: int | None = None, prefix: str = "") -> DataFrame:
    """Decode framed JSON ``col``, binding like the record class.

    The frame id must be a JSON schema, else unknown_schema; the payload must
    be UTF-8 text of one JSON object whose fields bind, else bad_payload.
    Adds ``{prefix}schema_id``, ``{prefix}error`` and the schema's fields.
    """
    schema = catalog.json_schema(catalog.resolve(subject, version).schema_id)
    b = F.col(col)
    tmp, txt = f"__{prefix}jstatus", f"__{prefix}jtext"
    df = df.withColumns({
        f"{prefix}schema_id": B.frame_schema_id(b),
        tmp: B.frame_status(b, catalog.json_ids()),
        txt: B.frame_payload(b).cast("string"),
    })
    live = b.isNotNull() & F.col(tmp).isNull()
    df = bind_json(df, F.when(live, F.col(txt)), schema, allow_extra=False,
                   shape_error=("bad_payload", "bad_payload"), field_error="bad_payload", prefix=f"__{prefix}j_")
    error = F.coalesce(
        F.col(tmp),
        F.when(live & ~F.is_valid_utf8(F.col(txt)), F.lit("bad_payload")),
        F.when(live, F.col(f"__{prefix}j_bind_error")),
    )
    df = df.withColumn(f"{prefix}error", error)
    out = {f"{prefix}{f.name}": F.when(F.col(f"{prefix}error").isNull() & live, F.col(f"__{prefix}j_{f.name}")) for f in schema.fields}
    df = df.withColumns(out)
    return df.drop(*[c for c in df.columns if c.startswith(f"__{prefix}j")])


def json_contract_column(df: DataFrame, catalog: SchemaCatalog, col: str, subject: str) -> DataFrame:
    """Violations of the framed JSON ``col`` against the subject's schema.

    Keeps rows whose bytes are non-null with a well-formed frame (magic 0,
    a known JSON id); adds ``violations`` and ``valid``.
    """
    schema = catalog.json_schema(catalog.resolve(subject).schema_id)
    b = F.col(col)
    framed = b.isNotNull() & B.frame_status(b, catalog.json_ids()).isNull()
    df = df.filter(framed).withColumn("__ctext", B.frame_payload(b).cast("string"))
    df = json_violations(df, F.col("__ctext"), schema, prefix="__c_")
    v = F.when(F.is_valid_utf8(F.col("__ctext")), F.col("__c_violations")).otherwise(F.array(F.lit("malformed")))
    return df.withColumn("violations", v).withColumn("valid", F.size("violations") == 0).drop("__ctext", "__c_violations")


def dedupe_records(df: DataFrame, keys=("topic", "partition", "offset")) -> DataFrame:
    """One row per topic record: archive rows sharing the record's coordinates
    are copies written twice, so any one serves."""
    return df.dropDuplicates(list(keys))


def last_header(headers: Column, name: str) -> Column:
    """Value of the last header called ``name`` in list order; null when there
    is none or its value is null."""
    matches = F.filter(headers, lambda h: h.getField("key") == F.lit(name))
    return F.when(F.size(matches) > 0, F.element_at(matches, -1).getField("value"))

"""Landing a topic of orders, which nest their lines, as a flat table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.avro import decode_avro
from ..functions.avro_schema import parse
from ..sources.catalog import SchemaCatalog

ORDER = """{"type": "record", "name": "Order", "fields": [
  {"name": "order_key", "type": "long"},
  {"name": "status", "type": ["null", "string"], "default": null},
  {"name": "total", "type": ["null", "double"], "default": null},
  {"name": "lines", "type": {"type": "array", "items": {"type": "record", "name": "Line", "fields": [
    {"name": "number", "type": ["null", "int"], "default": null},
    {"name": "quantity", "type": ["null", "double"], "default": null},
    {"name": "shipped", "type": ["null", {"type": "long", "logicalType": "timestamp-micros"}], "default": null},
    {"name": "tags", "type": {"type": "map", "values": "string"}}]}}}]}"""


def order_lines(records: DataFrame, catalog: SchemaCatalog) -> DataFrame:
    """One row per order and line of a topic of framed Avro orders.

    Each value is decoded by the schema that its frame names, whatever other
    fields that has. An order without lines gives one row with null line
    columns; a null or undecodable value gives none.
    """
    orders = decode_avro(records.select("value"), "value", catalog.avro_writers(), parse(ORDER), "")
    orders = orders.where("value is not null and error is null")
    lines = orders.select("order_key", "status", "total", F.explode_outer("lines").alias("line"))
    return lines.select("order_key", "status", "total", "line.number", "line.quantity", "line.shipped",
                        F.col("line.tags")["flag"].alias("flag"), F.col("line.tags")["state"].alias("state"))

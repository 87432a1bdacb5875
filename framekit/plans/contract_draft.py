"""Drafting a data contract from what clients really send."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_paths import path_facts
from ..operators.requests import bind_requests
from . import common as C

# Bodies with these errors are no JSON objects sent as such.
NO_OBJECT = ("unsupported_media_type", "malformed", "not_object")


def draft_request_contract(spark: SparkSession, base: str) -> DataFrame:
    """Every field at any depth of the landed request bodies: its types, how often
    it was sent, whether each object that could hold it does, and its longest text."""
    sent = bind_requests(C.requests(spark, base)).filter(F.col("error").isNull() | ~F.col("error").isin(*NO_OBJECT))
    facts = path_facts(sent, "body")
    objects = facts.filter("type = 'object'").select(F.col("path").alias("parent"), F.col("seen").alias("objects"))
    fields = facts.filter("parent is not null").groupBy("path", "parent").agg(
        F.sort_array(F.collect_set("type")).alias("types"), F.sum("seen").alias("seen"), F.max("max_length").alias("max_length"))
    always = ~F.col("path").endswith("/~") & (F.col("seen") == F.coalesce("objects", F.lit(0)))
    return fields.join(objects, "parent", "left").select("path", "types", "seen", always.alias("required"), "max_length")


def contract_schema(draft: DataFrame) -> str:
    """The draft as a draft-07 JSON schema, which every body it was made from
    satisfies. It is one document, so all fields are brought together here."""
    top = {"$schema": "http://json-schema.org/draft-07/schema#", "type": "object"}
    nodes = {"": top}
    for row in sorted(draft.collect(), key=lambda r: r.path.count("/")):
        node = nodes[row.path] = {"type": list(row.types)}
        if row.max_length is not None:
            node["maxLength"] = row.max_length
        parent, name = row.path.rsplit("/", 1)
        if name == "~":
            nodes[parent]["items"] = node
            continue
        name = name.replace("~1", "/").replace("~0", "~")
        nodes[parent].setdefault("properties", {})[name] = node
        if row.required:
            nodes[parent].setdefault("required", []).append(name)
    return json.dumps(top)

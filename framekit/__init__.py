"""framekit: Spark jobs over topics of schema-registry-framed Avro and JSON records.

Decode archived topics into typed DataFrames, reconcile schema versions, check
JSON contracts, number, reshape and re-key records, convert between formats
and write topics, tables or text, in batch jobs and checkpointed streams.
"""

__version__ = "0.1.0"

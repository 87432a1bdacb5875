"""Column-expression building blocks: bytes, Avro, JSON, rendering, hashing."""

"""A guard that keeps filters above a chain of staged projections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fence(c: Column) -> Column:
    """Return ``c`` unchanged, behind a cheap non-deterministic guard.

    The decoders are chains of projections whose columns refer to earlier
    steps several times. Catalyst pushes a filter on such a column below the
    projections by inlining their expressions, which would repeat the parsing
    (or multiply the expression at every step); it never pushes a predicate
    through a projection holding a non-deterministic expression, so the guard
    keeps filters above the decoder. ``spark_partition_id() >= 0`` is always
    true.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), c)

"""Top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 64


def top_k_per_group(df: DataFrame, group: str, order: list, k: int, shard_on: str, shards: int = SHARDS) -> DataFrame:
    """Rows ranked 1..k within ``group`` by ``order`` (which must be a total
    order), with their ``rank``.

    Each group is split into hash shards of ``shard_on``; each shard keeps its
    own top k, and only those ``shards * k`` candidates per group meet in the
    final ranking. The global top k is always among the shard winners.
    """
    sharded = df.withColumn("__shard", F.pmod(F.xxhash64(shard_on), F.lit(shards)))
    local = sharded.withColumn("__r", F.row_number().over(Window.partitionBy(group, "__shard").orderBy(*order)))
    cand = local.filter(F.col("__r") <= k).drop("__r", "__shard")
    ranked = cand.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.filter(F.col("rank") <= k)

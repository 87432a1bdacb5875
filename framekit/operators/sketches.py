"""Heavy hitters with bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k`` counters per group while it streams its rows
(Arrow batches, counted with pandas), so its memory does not grow with the
number of distinct keys. Summaries of different tasks merge by adding their
counters. A key's estimate undercounts it by at most n / (k + 1), where n is
the number of rows of its group, and never overcounts it.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reduce(counts: dict, k: int) -> dict:
    """Keep at most ``k`` counters: subtract the (k+1)-th largest count from
    every counter and drop those left at zero or below."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _summarize(k: int):
    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries: dict = {}
        for batch in batches:
            pdf = batch.to_pandas()
            if pdf.empty:
                continue
            for group, sub in pdf.groupby("__group", sort=False):
                counts = summaries.setdefault(group, {})
                for key, c in sub["__key"].value_counts(sort=False).items():
                    counts[key] = counts.get(key, 0) + int(c)
                summaries[group] = _reduce(counts, k)
        groups, keys, counts = [], [], []
        for group, summary in summaries.items():
            for key, c in summary.items():
                groups.append(group)
                keys.append(key)
                counts.append(c)
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame({"__group": groups, "__key": keys, "__count": pd.Series(counts, dtype="int64")}),
            preserve_index=False)

    return per_task


def frequent_items(df: DataFrame, group: str, key: str, k: int) -> DataFrame:
    """Estimated counts (``count_est``) of the frequent non-null ``key``
    values of each ``group``: at most ``k`` counters per group and task,
    merged by summation. Every key whose count exceeds n / (k + 1) appears,
    each estimate within n / (k + 1) below the true count (n: the group's
    rows)."""
    rows = df.select(F.col(group).alias("__group"), F.col(key).alias("__key")).filter(F.col("__key").isNotNull())
    summaries = rows.mapInArrow(_summarize(k), "__group string, __key binary, __count long")
    return summaries.groupBy("__group", "__key").agg(F.sum("__count").alias("count_est")).select(
        F.col("__group").alias(group), F.col("__key").alias(key), "count_est")

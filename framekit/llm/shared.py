"""Helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The cluster's folder for intermediate tables: spark.checkpoint.dir, or
    where a session names none, a folder under its warehouse."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        named = context.getConf().get("spark.checkpoint.dir")
        context.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and go on from there.

    Later stages read the written rows, so a lost executor costs a reread.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has long columns a and b. Returns node and root, one row for each
    node of an edge. Each turn points every node at its smallest neighbour,
    follows the pointers to their ends, doubling their length at every step, and
    contracts the graph.
    """
    edges = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        step = cut_lineage(near.select("node", F.least("node", "low").alias("root")))
        moved = True
        while moved:
            further = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            further = cut_lineage(step.join(further, "root"))
            moved = not further.where("next <> root").isEmpty()
            step = further.select("node", F.col("next").alias("root"))
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = cut_lineage(roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        ends_a = step.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        ends_b = step.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        edges = edges.join(ends_a, "a").join(ends_b, "b").where("ra <> rb")
        edges = cut_lineage(edges.select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct())
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


Group = dict[str, np.ndarray | list[np.ndarray]]


def map_groups(df: DataFrame, keys: list[str], run: Callable[[Group], tuple], schema: str) -> DataFrame:
    """Apply ``run`` to the rows of each group, and return what it gives.

    ``run`` gets numpy columns (a binary column as a list of uint64 arrays) and
    returns one array for each column of ``schema``. Groups arrive sorted in
    large Arrow batches, so a million small groups cost little more than their
    rows. All columns but binary ones are numbers without nulls.
    """
    names = [c.split()[0] for c in schema.split(",")]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[Group] = []  # the last group so far
        for batch in batches:
            if not batch.num_rows:
                continue
            columns = {name: _numpy(batch.column(name)) for name in batch.schema.names}
            changes = np.zeros(batch.num_rows, bool)
            for k in keys:
                changes[1:] |= columns[k][1:] != columns[k][:-1]
                changes[0] |= bool(rest) and rest[-1][k][-1] != columns[k][0]
            start, done = 0, []
            for end in [*np.flatnonzero(changes).tolist(), batch.num_rows]:
                if end > start:
                    rest.append({name: c[start:end] for name, c in columns.items()})
                if end < batch.num_rows:
                    done.append(run(_joined(rest)))
                    rest, start = [], end
            if done:
                yield _batch(done)
        if rest:
            yield _batch([run(_joined(rest))])

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*done)], names)

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(split, schema)


def _numpy(column: pa.Array) -> np.ndarray | list[np.ndarray]:
    if not pa.types.is_binary(column.type):
        return column.to_numpy(zero_copy_only=False)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].tolist()
    return [np.frombuffer(data, np.uint64, (b - a) // 8, a) for a, b in zip(bounds, bounds[1:])]


def _joined(parts: list[Group]) -> Group:
    if len(parts) == 1:
        return parts[0]
    return {k: np.concatenate([p[k] for p in parts]) if isinstance(c, np.ndarray) else sum((p[k] for p in parts), []) for k, c in parts[0].items()}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")

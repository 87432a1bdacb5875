"""Nearest vectors by multi-probe p-stable hashing.

Each of TABLES hash tables cuts space along PROJECTIONS random directions into
slabs of one width; a bucket is one cell. A query visits its own cell and the
cells next to it that are likeliest to hold near vectors: the closer it lies to
a slab's border, the likelier its neighbours lie beyond it. Spark deals buckets
out in blocks of bounded size; within a block the distances of all visiting
queries are exact, and only the nearest few of each query leave it. Queries that
find too few vectors in their cells are compared with all.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from framekit.llm.shared import cut_lineage, map_groups

TABLES = 3
PROJECTIONS = 7
PROBES = 70  # cells that a query visits in each table
WIDTH = 2.8 / 2**0.5  # of a slab, in typical distances between two vectors
MARKS = 32  # vectors from which the typical distance is measured
BLOCK = 20_000  # vectors in a block
SEED = 41


def probe_order(projections: int, probes: int) -> list[tuple[int, ...]]:
    """Sets of border crossings from the likeliest to the least likely.

    Borders are numbered from the nearest (0) to the farthest
    (2 * projections - 1); j and its opposite 2 * projections - 1 - j belong to
    one direction and exclude each other. A set's cost is the sum of the
    expected squared distances of its borders.
    """
    m = projections
    j = np.arange(1, m + 1)
    near = j * (j + 1) / (4 * (m + 1) * (m + 2))
    far = 1 - (2 * m + 1 - np.arange(m + 1, 2 * m + 1)) / (m + 1) + (2 * m + 1 - np.arange(m + 1, 2 * m + 1)) * (2 * m + 2 - np.arange(m + 1, 2 * m + 1)) / (4 * (m + 1) * (m + 2))
    cost = np.concatenate([near, far]).tolist()
    order, heap = [()], [(cost[0], (0,))]
    while heap and len(order) < probes:
        total, chosen = heapq.heappop(heap)
        if all(2 * m - 1 - x not in chosen for x in chosen):
            order.append(chosen)
        last = chosen[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], (*chosen[:-1], last + 1)))
            heapq.heappush(heap, (total + cost[last + 1], (*chosen, last + 1)))
    return order


class Hasher:
    """Cells of vectors in every table."""

    def __init__(self, size: int, tables: int = TABLES, projections: int = PROJECTIONS, width: float = WIDTH, probes: int = PROBES, distance: float = 1.0):
        rng = np.random.default_rng(SEED)
        self.shape = (tables, projections)
        self.directions = rng.normal(size=(size, tables * projections)) / (width * distance)
        self.shifts = rng.random(tables * projections)
        self.odd = rng.integers(1, 2**62, (tables, projections), dtype=np.int64) * 2 + 1
        self.order = probe_order(projections, probes)

    def _places(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors @ self.directions + self.shifts).reshape(-1, *self.shape)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table, as one number."""
        return (np.floor(self._places(vectors)).astype(np.int64) * self.odd).sum(2)[:, :, None]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Cells to visit for each vector and table, likeliest first."""
        places = self._places(vectors)
        below = places - np.floor(places)
        m = self.shape[1]
        borders = np.argsort(np.concatenate([below, 1 - below], 2), 2)  # nearest first
        steps = np.where(borders < m, -1, 1) * np.take_along_axis(np.broadcast_to(self.odd, places.shape), borders % m, 2)
        home = (np.floor(places).astype(np.int64) * self.odd).sum(2)
        return np.stack([home + steps[:, :, list(chosen)].sum(2) for chosen in self.order], 2)


def nearest(
    vectors: DataFrame, queries: DataFrame, count: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", hasher: dict | None = None
) -> DataFrame:
    """The ``count`` nearest vectors found for each query, by Euclidean distance.

    ``vectors`` and ``queries`` have an id and an array of numbers; a query's
    own id is never among its results. Vectors that are null, empty, all zero or
    hold a null or a value that isn't finite take no part, nor do those of
    another length than most, or without an id. Rows with equal ids and vectors
    count once. Among equal distances the smaller id comes first.

    Returns query_id, rank (from 1), vec_id and score, the distance in double
    precision. ``hasher`` changes the parameters of ``Hasher``.
    """
    index, asked = (_usable(df, id_col, vector_col) for df in (vectors, queries))
    common = index.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return asked.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    size = int(common["size"])
    index, asked = (df.where(F.col("size") == size).select("id", "vector").distinct() for df in (index, asked))
    cells = Hasher(size, **{"distance": _typical_distance(index), **(hasher or {})})

    listed = cut_lineage(index.mapInArrow(_celled(cells.cells, False), CELLED))
    largest = listed.groupBy("place", "cell").count().agg(F.max("count")).first()[0]
    blocks = 1 + (largest or 0) // BLOCK
    listed = listed.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    visits = asked.mapInArrow(_celled(cells.probes, True), CELLED)
    visits = visits.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def run(group):
        asks = group["asks"] == 1
        ids, rows = group["id"], np.stack(group["vector"]).view(np.float64)
        known, near = ids[~asks], rows[~asks]
        out = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),)]
        lengths = (near**2).sum(1)
        for start in range(0, len(known) and int(asks.sum()), 256):
            who, what = ids[asks][start : start + 256], rows[asks][start : start + 256]
            rough = lengths - 2 * what @ near.T
            rough[who[:, None] == known] = np.inf
            # A few more than asked for, as the exact distances may order them anew.
            keep = min(len(known), count + 1)
            limit = np.partition(rough, keep - 1, 1)[:, keep - 1 : keep] + 1e-9 * (1 + lengths.max())
            q, v = np.nonzero((rough <= limit) & np.isfinite(rough))
            exact = np.sqrt(((what[q] - near[v]) ** 2).sum(1))
            order = np.lexsort((known[v], exact, q))
            place = np.arange(len(q)) - np.searchsorted(q, q[order])
            order = order[place < count]
            out.append((who[q[order]], known[v[order]], exact[order]))
        return tuple(map(np.concatenate, zip(*out)))

    def ranked(rows: DataFrame) -> DataFrame:
        found = map_groups(rows, ["place", "cell", "block"], run, "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        best = found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
        return cut_lineage(best.select("query_id", "rank", "vec_id", "score"))

    near = ranked(listed.union(visits.select(listed.columns)))
    full = near.where(F.col("rank") == count).select(F.col("query_id").alias("id"))
    short = cut_lineage(asked.join(full, "id", "left_anti"))
    if short.isEmpty():
        return near
    # Every block of vectors meets every block of these queries.
    everyone = listed.where("place = 0")
    parts, blocks = (1 + df.count() // BLOCK for df in (short, everyone))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    everyone = everyone.withColumns({"cell": F.lit(0).cast("long"), "block": dealt(blocks)}).withColumn("place", numbers(parts))
    short_rows = short.mapInArrow(_celled(lambda rows: np.zeros((len(rows), 1, 1), np.int64), True), CELLED)
    short_rows = short_rows.withColumn("place", dealt(parts)).withColumn("block", numbers(blocks))
    rest = ranked(everyone.select(listed.columns).union(short_rows.select(listed.columns)))
    return near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(near.columns).union(rest)


CELLED = "id long, place long, cell long, asks long, vector binary"


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id, vector (its doubles as bytes come later) and size of the vectors that take part."""
    df = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    df = df.where("id is not null and size(vector) > 0").where(fine & F.exists("vector", lambda x: x != 0))
    return df.withColumn("size", F.size("vector"))


def _typical_distance(vectors: DataFrame) -> float:
    """Median distance of the vectors from MARKS of them, without equal ones."""
    marks = vectors.orderBy(F.xxhash64("id"), "id").limit(MARKS).select("vector").collect()
    marks = np.array([r["vector"] for r in marks])

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = part.column(0).flatten().to_numpy().reshape(part.num_rows, -1)
                others = marks[np.arange(len(rows)) % len(marks)]
                yield pa.RecordBatch.from_arrays([pa.array(np.sqrt(((rows - others) ** 2).sum(1)))], ["distance"])

    distances = vectors.select("vector").mapInArrow(run, "distance double")
    return distances.where("distance > 0").agg(F.percentile_approx("distance", 0.5)).first()[0] or 1.0


def _celled(cells, asks: bool):
    """Rows of each vector in each of its cells."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                found = cells(rows)
                _, tables, each = found.shape
                row = np.repeat(np.arange(part.num_rows), tables * each)
                columns = {
                    "id": part.column(0).take(pa.array(row)),
                    "place": pa.array(np.tile(np.repeat(np.arange(tables), each), part.num_rows)),
                    "cell": pa.array(found.ravel()),
                    "asks": pa.array(np.full(found.size, int(asks))),
                    "vector": pa.array([x.tobytes() for x in rows], pa.binary()).take(pa.array(row)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return run

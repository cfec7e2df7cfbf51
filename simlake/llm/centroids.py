"""Exact k-means clustering of integer vectors by a bisector tournament.

The points nearer to one of two centroids lie on one side of the plane halfway between them.  So
for every pair of centroids the plane's integer normal and threshold are computed once; a vector
then passes k - 1 sign tests, each of which eliminates one centroid.  Zero, the same distance,
favours the smaller number.  Only the distance to the winner is computed, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simlake.llm.staging import stage

# Doubles hold whole numbers exactly up to this size.
EXACT = 1 << 53
# Vectors that pass the tests together.
BLOCK = 4096


def lattice_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(id, ``vector``: floor(scale * component) as whole numbers).

    Rows whose vector is null, has another number of components, or holds a null, NaN or infinite
    one are left out.  Repeated rows stay, and so do rows with a null id.  A component that
    exceeds 64 bits after scaling is an error.  Other columns are not read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1)
            kept = np.asarray(values.value_lengths().fill_null(-1)) == dimensions
            batch = batch.filter(pa.array(kept))
            flat = batch.column(1).flatten()
            numbers = flat.fill_null(float("nan")).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(numbers).all(axis=1)
            scaled = np.floor(numbers[finite] * scale)
            if np.abs(scaled).max(initial=0) >= 1 << 63:
                raise OverflowError("a component exceeds 64 bits after scaling")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).filter(pa.array(finite)), _lists(scaled.astype(np.int64))], ["id", "vector"])
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return rows.mapInArrow(run, "id long, vector array<long>").withColumnRenamed("id", id_col)


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


class Tournament:
    """The planes between all pairs of ``centroids`` (k rows of whole numbers): k² · dimensions numbers."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, object)
        self.normals = self.centroids[:, None] - self.centroids[None]
        squares = (self.centroids ** 2).sum(axis=1)
        self.thresholds = squares[:, None] - squares[None]
        self.reach = max(1, int(np.abs(self.normals).max()), int(np.abs(self.centroids).max()))
        self.edge = int(np.abs(self.thresholds).max())
        self.doubles = [x.astype(float) for x in (self.centroids, self.normals, self.thresholds)]

    def winners(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number and the squared distance to it, for rows of whole numbers."""
        most = int(np.abs(vectors).max(initial=0))
        # Doubles are exact while no sum can leave their range of whole numbers; beyond it, Python's numbers are.
        exact = max(2 * self.reach * most + self.edge, (most + self.reach) ** 2) * vectors.shape[1] < EXACT
        centroids, normals, thresholds = self.doubles if exact else (self.centroids, self.normals, self.thresholds)
        vectors = vectors.astype(float if exact else object)
        best = np.zeros(len(vectors), int)
        for rival in range(1, len(centroids)):
            # |v - best|² - |v - rival|²: the rival wins if it is positive.
            side = thresholds[best, rival] - 2 * (normals[best, rival] * vectors).sum(axis=1)
            best[side > 0] = rival
        distance = ((vectors - centroids[best]) ** 2).sum(axis=1)
        return best, distance.astype(np.int64)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            yield part.column(0), part.column(1).flatten().to_numpy().reshape(len(part), -1)


def _totals(vectors: DataFrame, centroids: list[list[int]]) -> dict[int, tuple[int, int, list[int]]]:
    """Per non-empty cluster: size, summed distance and summed vectors.

    A task sends one row per cluster, and the driver receives k · dimensions numbers.
    """
    shape = len(centroids), len(centroids[0])

    def run(batches):
        tournament = Tournament(centroids)
        sizes, inertia, sums = [0] * shape[0], [0] * shape[0], np.zeros(shape, object)
        for _, rows in _blocks(batches):
            best, distance = tournament.winners(rows)
            wide = int(np.abs(rows).max()) >= 1 << 50 or int(distance.max()) >= 1 << 50
            for cluster in np.unique(best):
                chosen = best == cluster
                sizes[cluster] += int(chosen.sum())
                inertia[cluster] += int(distance[chosen].sum(dtype=object if wide else None))
                sums[cluster] += rows[chosen].astype(object if wide else np.int64).sum(axis=0).astype(object)
        found = [i for i, size in enumerate(sizes) if size]
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(found, pa.int32()), "size": pa.array([sizes[i] for i in found], pa.int64()),
            "numbers": pa.array([[str(x) for x in (inertia[i], *sums[i])] for i in found], pa.list_(pa.string()))})
    parts = vectors.mapInArrow(run, "cluster int, size long, numbers array<string>")
    rows = parts.select("cluster", "size", F.posexplode("numbers").alias("place", "number")).groupBy(
        "cluster", "place").agg(F.sum("size").alias("size"), F.sum(F.col("number").cast("decimal(38,0)")).alias("sum"))
    out: dict[int, tuple[int, int, list[int]]] = {}
    for row in sorted(rows.collect()):
        if row.place == 0:
            out[row.cluster] = (row.size, int(row.sum), [])
        else:
            out[row.cluster][2].append(int(row.sum))
    return out


def clustered(vectors: DataFrame, k: int, rounds: int, order: Callable, id_col: str = "vec_id") -> DataFrame:
    """Cluster the rows of :func:`lattice_vectors`.

    The first centroids are the k vectors whose id has the least ``order(column)``, equal ones by
    vector; with fewer vectors than k there are fewer clusters.  In each round every vector joins
    its nearest centroid (ties: the smaller number), then a centroid becomes the floor of its
    vectors' mean; one without vectors stays.  After the last round vectors are assigned again.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all) and ``centroid``.  No vectors give no rows.
    A distance or inertia beyond 64 bits is an error.
    """
    vectors = stage(vectors)
    first = vectors.orderBy(order(F.col(id_col)), "vector").limit(k).select("vector").collect()
    centroids = [row.vector for row in first]
    schema = (f"`{id_col}` long, cluster int, distance long, cluster_inertia long, inertia long, "
              "centroid array<long>")
    if not centroids:
        return vectors.sparkSession.createDataFrame([], schema)
    for _ in range(rounds):
        for cluster, (size, _, sums) in _totals(vectors, centroids).items():
            centroids[cluster] = [x // size for x in sums]
    inertia = {cluster: total for cluster, (_, total, _) in _totals(vectors, centroids).items()}

    def run(batches):
        tournament = Tournament(centroids)
        places = pa.array(centroids, pa.list_(pa.int64()))
        per_cluster = np.array([inertia.get(i, 0) for i in range(len(centroids))], np.int64)
        for ids, rows in _blocks(batches):
            best, distance = tournament.winners(rows)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(best, pa.int32()), pa.array(distance), pa.array(per_cluster[best], pa.int64()),
                 pa.array(np.full(len(best), sum(inertia.values())), pa.int64()), places.take(pa.array(best))],
                [id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid"])
    return vectors.mapInArrow(run, schema)

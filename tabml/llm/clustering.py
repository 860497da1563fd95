"""K-means on whole numbers, with a nearest-centroid search that looks at coarse differences first.

Vectors and centroids are turned by a Walsh-Hadamard transform.  It multiplies every squared distance by
the number of components and needs only additions, so distances stay exact.  Its first coefficients describe
a vector as a whole and hold much of the distance, so most centroids are ruled out after a few of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.llm.tables import discard, stored

SIZE = 64
SCALE = 256
# Sums of squares fit a long only below this size of a component.
LARGEST = 8192
# Coefficients looked at before centroids are ruled out again.
STEPS = (4, 8, 16, 32, SIZE)
CHUNK = 4096


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """Coefficients of each row of ``SIZE`` integers, those with few changes of sign first."""
    return _transformed(rows)[:, _COARSE_FIRST]


def _transformed(rows: np.ndarray) -> np.ndarray:
    cube = rows.reshape(-1, *[2] * (SIZE.bit_length() - 1))
    for axis in range(1, cube.ndim):
        left, right = np.take(cube, 0, axis), np.take(cube, 1, axis)
        cube = np.stack([left + right, left - right], axis)
    return cube.reshape(-1, SIZE)


_COARSE_FIRST = np.argsort((np.diff(_transformed(np.eye(SIZE, dtype=np.int64)), axis=0) != 0).sum(axis=0))


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid of each row, the first of equally near ones, and its squared distance."""
    turned, centres = walsh_hadamard(vectors), walsh_hadamard(centroids)

    def part(row: np.ndarray, centre: np.ndarray, low: int, high: int) -> np.ndarray:
        gap = turned[row, low:high] - centres[centre, low:high]
        return np.einsum("ij,ij->i", gap, gap)

    every = np.arange(len(turned))
    row, centre = np.repeat(every, len(centres)), np.tile(np.arange(len(centres)), len(turned))
    distance = part(row, centre, 0, STEPS[0])
    # The centroid that looks best so far is measured in full: whatever exceeds it already is strictly worse.
    limit = part(every, distance.reshape(len(turned), -1).argmin(axis=1), 0, SIZE)
    for low, high in zip(STEPS[:-1], STEPS[1:], strict=True):
        left = distance <= limit[row]
        row, centre, distance = row[left], centre[left], distance[left]
        distance = distance + part(row, centre, low, high)
    order = np.lexsort((centre, distance, row))
    best = order[np.unique(row[order], return_index=True)[1]]
    return centre[best], distance[best] // SIZE


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """One row per vector: ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid``.

    Components of ``embedding`` are multiplied by 256 and rounded down.  The first centroids are the vectors
    whose ids have the smallest SHA-256 digests together with ``seed``.  In each round every vector joins its
    nearest centroid (the first of equally near ones), and each centroid moves to the mean of its vectors,
    rounded down; one without vectors stays.  ``distance`` is squared, and the inertias are its sums over the
    cluster and over all.  Only the centroids and their sums reach the driver.

    Vectors that are NULL, have another number of components than 64, or hold NULL, NaN or a value of 8192 or
    more in size have no row.  Repeated rows count each time.  With fewer vectors than ``clusters``, each starts
    a cluster.  Other columns are ignored; no rows give no rows.
    """
    kept = vectors.where(F.size("embedding") == SIZE).where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    points = stored(kept.select("vec_id", whole.alias("point")), "whole-number-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "point").limit(clusters).collect()
    if not first:
        return points.selectExpr("vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia",
                                 "0L AS inertia", "point AS centroid")
    centroids = np.array([row["point"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    found = stored(points.mapInArrow(lambda batches: _members(batches, centroids),
                                     "vec_id long, cluster int, distance long"), "cluster-members")
    discard(points)
    sums = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = found.sparkSession.createDataFrame(
        [(c, sums[c], sum(sums.values()), centroids[c].tolist()) for c in sorted(sums)],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK):
            part = batch.slice(at, CHUNK)
            yield part, part.column("point").flatten().to_numpy().astype(np.int64).reshape(-1, SIZE)


def _members(batches: Iterable[pa.RecordBatch], centroids: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, points in _chunks(batches):
        cluster, distance = nearest_centroids(points, centroids)
        yield pa.record_batch([part.column("vec_id").cast(pa.int64()), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())],
                              names=["vec_id", "cluster", "distance"])


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round."""
    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last column counts the vectors.
        sums = np.zeros((len(centroids), SIZE + 1), np.int64)
        for _, part in _chunks(batches):
            cluster, _ = nearest_centroids(part, centroids)
            np.add.at(sums, cluster, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        yield pa.record_batch([pa.array(np.arange(len(sums)), pa.int32()), pa.array(list(sums), pa.list_(pa.int64()))],
                              names=["cluster", "sums"])

    totals = (points.mapInArrow(add_up, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("place", "part"))
              .groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect())
    sums = np.zeros((len(centroids), SIZE + 1), np.int64)
    for cluster, place, total in totals:
        sums[cluster, place] = total
    count = sums[:, SIZE:]
    return np.where(count > 0, sums[:, :SIZE] // np.maximum(count, 1), centroids)

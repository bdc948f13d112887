"""Clustering vectors around centroids, with exact integer arithmetic and the threshold algorithm.

Every component has a list of the centroids, sorted by their value there. For each vector the lists are
walked outward from the vector's own value, all at the same pace. A centroid that appears in any list gets
its exact distance. Centroids that haven't appeared in any list are at least as far away as the frontiers of
all lists together, so the walk stops once that sum exceeds the best exact distance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pintscope.llm.common import staged
from pintscope.session import ship_package

#: Larger components count as this, so that squared distances fit 64 bits.
LARGEST = 2**27
FAR = np.iinfo(np.int64).max


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid and the squared distance; ties go to the smaller number."""
    count, length = centroids.shape
    order = np.argsort(centroids, axis=0, kind="stable").T
    lists = np.take_along_axis(centroids.T, order, axis=1)
    below = np.empty(vectors.shape, np.int64)
    for d in range(length):
        below[:, d] = np.searchsorted(lists[d], vectors[:, d]) - 1
    above = below + 1
    distances = np.full((len(vectors), count), FAR)
    active, columns = np.arange(len(vectors)), np.arange(length)
    while len(active):
        own, low, high = vectors[active], below[active], above[active]
        # The next entry downward and upward in every list; beyond its end a list has nothing left.
        down = np.where(low >= 0, own - lists[columns, np.maximum(low, 0)], FAR)
        up = np.where(high < count, lists[columns, np.minimum(high, count - 1)] - own, FAR)
        downward = down <= up
        seen = np.zeros((len(active), count), bool)
        entry = np.where(downward, np.maximum(low, 0), np.minimum(high, count - 1))
        np.put_along_axis(seen, order[columns, entry], True, axis=1)
        for number in range(count):
            rows = np.flatnonzero(seen[:, number] & (distances[active, number] == FAR))
            distances[active[rows], number] = ((own[rows] - centroids[number]) ** 2).sum(axis=1)
        below[active], above[active] = low - downward, high + ~downward
        frontier = (np.minimum(down, up) ** 2).sum(axis=1)
        unseen = (distances[active] == FAR).any(axis=1)
        active = active[unseen & (frontier <= distances[active].min(axis=1))]
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(vectors)), best]


def whole_vectors(rows: DataFrame, length: int, scale: int) -> DataFrame:
    """``vec_id, vector`` of the usable rows, each component scaled and rounded down to a whole number.

    Vectors of another length, NULL vectors and those with NULL or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where((F.size("embedding") == length) & finite)
    bounded = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x))
    whole = F.transform("embedding", lambda x: F.floor(bounded(x.cast("double") * scale)).cast("int"))
    return kept.select(F.col("vec_id").cast("bigint").alias("vec_id"), whole.alias("vector"))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(-1, length)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""
    ship_package(vectors.sparkSession)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, distance = nearest_centroids(_matrix(batch.column("vector"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(assigned, "vec_id bigint, cluster int, distance bigint")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of its vectors, rounded down; those without any stay.

    Every task sums up its own vectors, so one short row per task and centroid is shuffled.
    """
    ship_package(vectors.sparkSession)
    count, length = centroids.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, length), np.int64), np.zeros(count, np.int64)
        for batch in filter(len, batches):
            own = _matrix(batch.column("vector"), length)
            cluster, _ = nearest_centroids(own, centroids)
            for number in np.unique(cluster):
                sums[number] += own[cluster == number].sum(axis=0)
            sizes += np.bincount(cluster, minlength=count)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(sizes[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["cluster", "size", "sums"])

    parts = vectors.mapInArrow(summed, "cluster int, size bigint, sums array<bigint>")
    # Decimals, because the sums over all tasks can exceed 64 bits.
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), *[F.sum(F.col("sums")[d].cast("decimal(38,0)")).alias(f"s{d}") for d in range(length)])
    centroids = centroids.copy()
    for row in totals.collect():
        centroids[row["cluster"]] = [int(row[f"s{d}"]) // row["size"] for d in range(length)]
    return centroids


def cluster_vectors(rows: DataFrame, count: int = 16, length: int = 64, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every usable vector.

    ``rows`` have ``vec_id`` and ``embedding``; see ``whole_vectors`` for those that are left out. The first
    centroids are the ``count`` vectors whose seeded id has the smallest SHA-256, or all vectors if there are
    fewer. The driver holds the centroids only. Repeated rows count each time; an empty table gives no rows.
    """
    vectors = staged(whole_vectors(rows, length, scale), "whole-vectors")
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(place, "vec_id", "vector").limit(count).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, length)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, centroids)
    assigned = staged(assign(vectors, centroids), "clusters")
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    long = lambda total: min(total, FAR)
    facts = [(c, long(total), long(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c, total in inertia.items()]
    clusters = rows.sparkSession.createDataFrame([(c, int(t), int(a), h) for c, t, a, h in facts], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

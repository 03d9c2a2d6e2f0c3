"""Exact integer k-means whose assignments use Orchard's search.

Every centroid has a list of the other centroids, nearest first.  The search
for a vector walks the list of its current candidate; a closer centroid is
jumped to at once and its own list is walked from the start.  By the triangle
inequality nothing beyond twice the current distance can be closer, so the walk
stops there.  Centroids already compared are marked and skipped.

Vectors are whole numbers, so sums, centroids and distances are exact and do
not depend on how the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import stage_table
from shopstream.sources.topics import spread

SCALE = 256
BATCH = 8_192


def squared_distances(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    away = rows - others
    return np.einsum("...i,...i->...", away, away)


def neighbour_lists(centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every centroid all centroids by distance, itself first, and those squared distances."""
    apart = squared_distances(centroids[:, None, :], centroids[None, :, :])
    np.fill_diagonal(apart, -1)
    order = np.argsort(apart, axis=1, kind="stable")
    return order, np.maximum(np.take_along_axis(apart, order, axis=1), 0)


def orchard_nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number) and its squared distance, for all rows in step."""
    order, apart = neighbour_lists(centroids)
    count = len(centroids)
    best = np.zeros(len(rows), dtype=np.int64)
    least = squared_distances(rows, centroids[0])
    seen = np.zeros((len(rows), count), dtype=bool)
    seen[:, 0] = True
    at = np.ones(len(rows), dtype=np.int64)  # place in the candidate's list, behind the candidate itself
    walking = np.arange(len(rows))
    while True:
        walking = walking[at[walking] < count]
        # squared distances: beyond twice as far is beyond four times as much
        walking = walking[apart[best[walking], at[walking]] <= 4 * least[walking]]
        if not len(walking):
            return best, least
        other = order[best[walking], at[walking]]
        at[walking] += 1
        fresh = ~seen[walking, other]
        rows_now, other = walking[fresh], other[fresh]
        seen[rows_now, other] = True
        distance = squared_distances(rows[rows_now], centroids[other])
        closer = (distance < least[rows_now]) | ((distance == least[rows_now]) & (other < best[rows_now]))
        moved = rows_now[closer]
        best[moved], least[moved], at[moved] = other[closer], distance[closer], 1


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def whole_vectors(embeddings: DataFrame, width: int) -> DataFrame:
    """(vec_id, vector) of usable rows; each component x becomes floor(256 x)."""
    vector = F.col("embedding").cast("array<double>")
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") == width)).select("vec_id", vector.alias("v"))
    return usable.where(F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("v", lambda x: F.floor(x * SCALE)).alias("vector"))


def _sums(vectors: DataFrame, centroids: np.ndarray, width: int) -> dict[int, tuple[int, list[int]]]:
    """Per centroid, the number and componentwise sum of the vectors assigned to it."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), dtype=np.int64), np.zeros((len(centroids), width), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                rows = _matrix(batch.column("vector").slice(start, BATCH), width)
                cluster, _ = orchard_nearest(rows, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                np.add.at(total, cluster, rows)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(centroids)), "rows": count, "total": list(total)})

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, rows long, total array<long>")
    sums = parts.groupBy("cluster").agg(F.sum("rows"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]))
    return {cluster: (rows, total) for cluster, rows, total in sums.collect()}


def cluster_vectors(embeddings: DataFrame, clusters: int = 40, turns: int = 5, seed: int = 2, width: int = 64) -> DataFrame:
    """Return (vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256), one row per usable row.

    The first centroids are the vectors whose id hashes lowest with ``seed``.
    Each turn assigns all vectors and moves every centroid to the rounded-down
    mean of its own; one without vectors stays.  Rows without an id, and vectors that are
    null, of another width or hold a null or non-finite component, take no
    part; repeated rows count as often as they occur.  With fewer vectors than
    ``clusters`` each starts one.  ``distance`` and both inertias are squared.
    """
    vectors = stage_table(spread(whole_vectors(embeddings, width)), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.vector for r in vectors.orderBy(draw, "vector").limit(clusters).collect()],
                         dtype=np.int64).reshape(-1, width)
    for _ in range(turns if len(centroids) else 0):
        for cluster, (rows, total) in _sums(vectors, centroids, width).items():
            if rows:
                centroids[cluster] = [t // rows for t in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                cluster, distance = orchard_nearest(_matrix(part.column("vector"), width), centroids)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"])

    assigned = stage_table(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), "vector-clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    # one row per centroid
    sums = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    facts = assigned.sparkSession.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), digest) for i, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

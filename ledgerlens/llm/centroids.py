"""Cluster integer vectors around centroids, computing few of the distances.

Centroids are sorted by the mean of their components. For each vector they are
tried outward from the one whose mean is nearest to its own. Two inequalities
rule centroids out: a squared distance is never less than what the two means give,
and never less than what means and deviations give together. As soon as the means
alone give more than the best distance so far, all further centroids are out. The
distances that are left are computed in whole numbers, so results are exact and
don't depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
LARGEST = 1 << 24  # components up to here have squared distances that fit a long
SLACK = 1e-9  # more than the rounding errors of the bounds, as a share of the squared lengths


class Clustering(NamedTuple):
    """Each vector with its cluster and squared distance, and the final centroids."""

    assigned: DataFrame
    centroids: np.ndarray


def _profile(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, deviation (the length of what is left without the mean) and squared length of each vector."""
    values = vectors.astype(np.float64)
    mean = values.mean(1)
    return mean, np.linalg.norm(values - mean[:, None], axis=1), (values**2).sum(1)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector and its squared distance; the smaller number wins a tie."""
    size = vectors.shape[1]
    mean, deviation, length = _profile(vectors)
    centre_mean, centre_deviation, centre_length = _profile(centroids)
    slack = SLACK * (length + centre_length.max())
    by_mean = np.argsort(np.abs(mean[:, None] - centre_mean[None]), axis=1, kind="stable")
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    cluster = np.full(len(vectors), len(centroids))
    open_rows = np.arange(len(vectors))
    for turn in range(len(centroids)):
        tried = by_mean[open_rows, turn]
        bound = size * (mean[open_rows] - centre_mean[tried]) ** 2 - slack[open_rows]
        near = bound <= best[open_rows]
        open_rows, tried, bound = open_rows[near], tried[near], bound[near]
        if not len(open_rows):
            break
        near = bound + (deviation[open_rows] - centre_deviation[tried]) ** 2 <= best[open_rows]
        rows, tried = open_rows[near], tried[near]
        distance = ((vectors[rows] - centroids[tried]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (tried < cluster[rows]))
        best[rows[better]], cluster[rows[better]] = distance[better], tried[better]
    return cluster, best


def _blocks(batches: Iterator[pa.RecordBatch], size: int, scale: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(at, BLOCK_ROWS)
            values = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            yield part, np.floor(scale * values.astype(np.float64)).astype(np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Centroids at the rounded-down mean of their vectors; those without vectors stay."""
    size = centroids.shape[1]
    names = [f"s{k}" for k in range(size)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for _, vectors in _blocks(batches, size, scale):
            cluster = nearest(vectors, centroids)[0]
            counts += np.bincount(cluster, minlength=len(centroids))
            np.add.at(sums, cluster, vectors)
        full = np.flatnonzero(counts)
        columns = [pa.array(full.astype(np.int32)), pa.array(counts[full]), *[pa.array(x) for x in sums[full].T]]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "n", *names])

    parts = rows.select("vector").mapInArrow(add, f"cluster int, n long, {', '.join(f'{x} long' for x in names)}")
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *[F.sum(x) for x in names]).collect():
        moved[cluster] = np.array(sums) // n
    return moved


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 40,
    size: int = 64,
    scale: float = 256.0,
    rounds: int = 5,
    seed: int = 2,
    key: str = "vec_id",
    vector: str = "embedding",
) -> Clustering:
    """``vec_id, cluster, distance`` for each usable vector, and the centroids.

    Components become whole numbers: ``floor(scale * x)``. The vectors whose id,
    hashed with the seed, comes first start as centroids. Each round gives every
    vector to its nearest centroid and moves centroids to the rounded-down mean of
    theirs; an empty one stays. Then vectors are given out once more.

    Vectors that are null, of another length than ``size``, or hold a null, a
    non-finite component or one beyond ``LARGEST`` in whole numbers are left out.
    Rows that share an id count one by one; rows without one belong to a cluster,
    but start one only if too few others can. With fewer vectors than ``clusters``
    each is a centroid. An empty table gives an empty table and no centroids.
    Further columns are ignored. Every round collects one row for each cluster.
    """
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * abs(scale) < LARGEST))
    kept = rows.where((F.size(vector) == size) & plain).select(F.col(key).alias("vec_id"), F.col(vector).alias("vector"))
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(place.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.floor(scale * np.array([row[0] for row in first], np.float64)).astype(np.int64).reshape(-1, size)
    if len(first):
        for _ in range(rounds):
            centroids = _moved(kept, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, vectors in _blocks(batches, size, scale):
            cluster, distance = nearest(vectors, centroids)
            yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return Clustering(kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids)


def with_inertia(found: Clustering) -> DataFrame:
    """Add ``cluster_inertia``, ``inertia`` and ``centroid_sha256`` to the clustered vectors.

    The inertia is the sum of squared distances, over the cluster and over all
    vectors. The digest is that of the centroid's components, joined by commas.
    """
    if not len(found.centroids):
        return found.assigned.selectExpr("*", "0L as cluster_inertia", "0L as inertia", "'' as centroid_sha256")
    sums = dict(found.assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in found.centroids.tolist()]
    by_cluster = F.array(*[F.lit(sums.get(k, 0)).cast("long") for k in range(len(digests))])
    return found.assigned.select(
        "*",
        by_cluster[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.array(*map(F.lit, digests))[F.col("cluster")].alias("centroid_sha256"),
    )

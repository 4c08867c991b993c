"""Clusters embedding vectors by k-means in whole numbers, skipping centroids that cannot be nearest.

Vectors become whole numbers first, so every distance, sum and mean is exact and a
rerun gives the same clusters whatever the partitions.

A rotation (the leading principal axes of a sample) gives each vector a few leading
coordinates and the length of the rest. For a vector and a centroid, the squared
distance of the leading coordinates plus the squared difference of the two lengths is
never above their squared distance. Only centroids whose bound does not exceed the
best distance found so far are compared in full, in 64-bit whole numbers. The rotation
decides how many are skipped, never which one is nearest.

Every pass reads the table anew and returns one partial sum for each task and
centroid, so no rotated copy of the vectors is stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revmine.llm.corpus import read
from revmine.session import materialize

#: Vectors that the rotation is computed from, those with the smallest hashes.
SAMPLE = 2048
#: Leading coordinates that are compared before whole vectors.
LEADING = 12
#: Components beyond this count as this much, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Pairs of vector and centroid that are looked at together.
STEP = 1 << 19


def usable(vector: str | Column, dimensions: int) -> Column:
    """Whether a vector has ``dimensions`` components, all of them finite numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(column, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False)))
    return F.coalesce((F.size(column) == dimensions) & finite, F.lit(False))


def whole_numbers(vectors: np.ndarray, scale: float) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def rotation(sample: np.ndarray, leading: int = LEADING) -> np.ndarray:
    """The ``leading`` principal axes of the rows of ``sample``, as orthonormal columns."""
    values, axes = np.linalg.eigh(np.cov(sample, rowvar=False, bias=True).reshape(sample.shape[1], -1))
    return axes[:, np.argsort(values)[::-1][:leading]]


def _rotated(vectors: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates, and the length of what is left of each vector."""
    exact = vectors.astype(np.float64)
    ahead = exact @ axes
    rest = np.einsum("ij,ij->i", exact, exact) - np.einsum("ij,ij->i", ahead, ahead)
    return ahead, np.sqrt(np.maximum(rest, 0))


def nearest(vectors: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each row's nearest centroid (of equally near ones the first), the squared distance, and how many distances were computed."""
    ahead, rest = _rotated(vectors, axes)
    c_ahead, c_rest = _rotated(centroids, axes)
    bound = (ahead ** 2).sum(1)[:, None] + (c_ahead ** 2).sum(1) - 2 * ahead @ c_ahead.T + (rest[:, None] - c_rest) ** 2
    # rounding may lift a bound by a few units in the last place of the terms that it is made of
    slack = 1e-9 * ((vectors.astype(np.float64) ** 2).sum(1) + (centroids.astype(np.float64) ** 2).sum(1).max()) + 1e-6
    first = bound.argmin(1)
    best = ((vectors - centroids[first]) ** 2).sum(1)
    chosen, compared = first.copy(), len(vectors)
    for c in range(len(centroids)):
        rows = np.flatnonzero((bound[:, c] <= best + slack) & (first != c))
        distance = ((vectors[rows] - centroids[c]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (c < chosen[rows]))
        best[rows[better]], chosen[rows[better]] = distance[better], c
        compared += len(rows)
    return chosen, best, compared


def _steps(column: pa.Array, dimensions: int, scale: float, most: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and whole-number vectors of each run of about ``most`` rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    for first in range(0, len(flat), most):
        yield first, whole_numbers(flat[first:first + most], scale)


def _totals(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray, scale: float) -> list[tuple[int, int, list[int]]]:
    """For each centroid that is nearest to any vector: its number, how many vectors, and their sum."""
    k, dimensions = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for _, part in _steps(batch.column("vector"), dimensions, scale, max(1, STEP // k)):
                chosen = nearest(part, centroids, axes)[0]
                order = np.argsort(chosen, kind="stable")
                found, at = np.unique(chosen[order], return_index=True)
                sums[found] += np.add.reduceat(part[order], at)
                counts += np.bincount(chosen, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(used, dimensions + 1)), pa.array(np.tile(np.arange(dimensions + 1), len(used))),
             pa.array(np.c_[sums, counts][used].ravel())], ["cluster", "place", "part"])

    parts = vectors.select("vector").mapInArrow(add, "cluster long, place long, part long")
    # at most one row for each centroid and component, however many vectors there are
    rows = parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    totals: dict[int, list[int]] = {}
    for r in rows:
        totals.setdefault(r.cluster, [0] * (dimensions + 1))[r.place] = int(r.total)
    return [(c, t[-1], t[:-1]) for c, t in sorted(totals.items())]


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: float = 64, seed: int = 1) -> DataFrame:
    """Per usable row of ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Components count as floor(``scale`` * x). The first centroids are the ``k`` vectors whose
    ``<seed>:<vec_id>`` has the smallest SHA-256 (all vectors if there are fewer; equal hashes are ordered
    by vector). Each round assigns all vectors to the nearest centroid, of equally near ones the first, and moves
    every centroid that has any to the floor of their mean. ``distance`` is squared; ``cluster_inertia`` and
    ``inertia`` add it up over the cluster and over all vectors, and stop at the largest 64-bit number.

    A vector that is null, has another number of components, or a null, infinite or NaN one, is left out.
    Components beyond ``LARGEST`` count as that. Repeated rows count each; a null vec_id
    is kept and never a first centroid before others. Other columns are ignored; an empty table gives no rows.
    """
    known = vectors.where(usable("embedding", dimensions)).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = known.orderBy(order.asc_nulls_last(), "vector").limit(max(k, SAMPLE)).select("vector").collect()
    if not drawn:
        return known.sparkSession.createDataFrame([], RESULT)
    sample = whole_numbers(np.array([r.vector for r in drawn]), scale)
    axes, centroids = rotation(sample), sample[:k].copy()
    for _ in range(rounds):
        for c, count, total in _totals(known, centroids, axes, scale):
            centroids[c] = [t // count for t in total]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in _steps(batch.column("vector"), dimensions, scale, max(1, STEP // len(centroids))):
                chosen, distance, _ = nearest(part, centroids, axes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").slice(first, len(part)), pc.cast(pa.array(chosen), pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = materialize(known.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    written = known.sparkSession.createDataFrame([(c, ",".join(map(str, v))) for c, v in enumerate(centroids.tolist())], "cluster int, components string")
    added = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("own"))
    whole = lambda total: F.least(total, F.lit((1 << 63) - 1).cast("decimal(38,0)")).cast("long")
    # one row for each centroid
    every = F.sum("own").over(Window.partitionBy())
    facts = added.join(written, "cluster").select(
        "cluster", whole(F.col("own")).alias("cluster_inertia"), whole(every).alias("inertia"), F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


def clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return cluster(read(spark, data_dir, "embeddings"))

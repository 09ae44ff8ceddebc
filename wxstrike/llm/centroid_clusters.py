"""K-means in which most vectors are assigned without looking at all centroids.

Every vector keeps a lower bound on its distance to any centroid but its own. When the centroids move, that bound
has to shrink by no more than a vector of the cluster can gain on a moved centroid. The farthest it can gain is
the whole move, but only a vector straight ahead of the centroid gains that much. All vectors of a cluster lie in
a sphere around its old centroid, and in the plane through that centre and the move, the sphere's widest view
of the move bounds the gain; a centroid that moves away makes the bound grow. A vector whose own centroid
is still nearer than the bound stays; only the others are compared with all centroids, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstrike.sources.store import Store

#: Components beyond this have squared distances that no long can hold.
LARGEST = 2**27
#: Room for rounding in bounds; distances that decide an assignment are whole numbers.
SLACK = 1e-9


def drift(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """For each cluster i, how much nearer than before any other centroid j can be to a vector of i.

    ``radius`` bounds the distance of i's vectors from ``old[i]``. Let a centroid move from a to b. A vector x
    gains |x - a| - |x - b|, which is the move's length times the mean cosine between the direction from b
    to a and the direction from x to the points between b and a. That cosine is largest at a; seen from a,
    the sphere's vectors differ from its centre by an angle of at most asin(radius / distance).
    """
    moves = old - new
    length = np.sqrt((moves**2).sum(axis=1))
    ahead = old[None] - old[:, None]  # from centre i to the old centroid j
    far = np.sqrt((ahead**2).sum(axis=2))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.clip(np.einsum("ijk,jk->ij", ahead, moves) / (far * length), -1, 1)
        spread = np.where(far > radius[:, None], np.arcsin(np.minimum(radius[:, None] / far, 1)), np.pi)
    gain = length * np.cos(np.maximum(np.arccos(cosine) - spread, 0))
    gain = np.where(length > 0, np.nan_to_num(gain, nan=np.inf), 0)
    gain = np.where(np.isfinite(gain), gain, length)
    np.fill_diagonal(gain, -np.inf)
    return gain.max(axis=1)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest centroid of each vector (ties: the smaller number), its squared distance, and a lower bound on the distance to the others."""
    squared = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    cluster = squared.argmin(axis=1)
    rows = np.arange(len(points))
    own = squared[rows, cluster]
    squared[rows, cluster] = np.iinfo(np.int64).max
    return cluster, own, np.sqrt(squared.min(axis=1)) if len(centroids) > 1 else np.full(len(points), np.inf)


def assign(points: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, bound: np.ndarray, drifts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cluster, squared distance, new bound, and which vectors had to be compared with all centroids."""
    own = ((points - centroids[cluster]) ** 2).sum(axis=1)
    bound = bound - drifts[cluster]
    bound -= SLACK * (1 + np.abs(bound))
    unclear = ~(np.sqrt(own) * (1 + SLACK) < bound)
    cluster = cluster.copy()
    for some in np.array_split(np.flatnonzero(unclear), unclear.sum() // 4096 + 1):
        cluster[some], own[some], bound[some] = nearest(points[some], centroids)
    return cluster, own, bound, unclear


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def whole_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """vec_id and v, the components as whole numbers floor(scale * x); unusable vectors are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(lists), width), False))
            values = batch.column("embedding").flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)  # null becomes NaN
            values = np.floor(scale * values)
            fit = (np.abs(values) <= LARGEST).all(axis=1)
            flat = pa.array(values[fit].astype(np.int32).ravel())
            yield pa.record_batch([batch.column("vec_id").filter(pa.array(fit)), pa.ListArray.from_arrays(pa.array(np.arange(fit.sum() + 1) * width, pa.int32()), flat)], ["vec_id", "v"])

    return vectors.select("vec_id", "embedding").mapInArrow(run, "vec_id long, v array<int>")


def clusters(vectors: DataFrame, count: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: str = "1:") -> tuple[DataFrame, list[list[int]]]:
    """vec_id, cluster, distance (squared) and scanned of every vector, and the final centroids.

    Components count as floor(scale * x), so all sums and distances are exact. The first centroids are the vectors
    with the smallest SHA-256 of ``seed`` and vec_id. Each round assigns every vector to its nearest centroid and moves
    each centroid to the rounded-down mean of its vectors; one without vectors stays. A last assignment
    follows. ``scanned`` says whether that one compared the vector with all centroids.

    Vectors that are null, have another width than ``width`` or hold null, non-finite or huge components (beyond
    2^27 after scaling) take no part. Repeated rows count each by itself; a null vec_id never starts a
    cluster unless vectors are too few. With fewer vectors than ``count`` there are as many clusters as vectors.
    """
    spark = vectors.sparkSession
    store = Store.fresh(spark, "clusters")
    state = store.replace(whole_vectors(vectors, width, scale), "vectors")
    start = state.orderBy(F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256).asc_nulls_last(), "v").limit(count)
    centroids = np.array([r.v for r in start.collect()], np.int64).reshape(-1, width)
    old, drifts = centroids, np.zeros(len(centroids))

    for turn in range(rounds + 1):
        state = store.replace(_assigned(state, centroids, drifts, first=turn == 0), f"round{turn}")
        if turn == rounds or not len(centroids):
            break
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("distance").alias("far"), *[F.sum(F.get("v", F.lit(i))).alias(f"s{i}") for i in range(width)])
        old, centroids, radius = centroids, centroids.copy(), np.zeros(len(centroids))
        for row in sums.collect():  # one row per cluster
            centroids[row.cluster] = [row[f"s{i}"] // row.n for i in range(width)]
            radius[row.cluster] = np.sqrt(row.far) * (1 + SLACK)
        drifts = drift(old.astype(float), centroids.astype(float), radius)
    return state.select("vec_id", "cluster", "distance", "scanned"), centroids.tolist()


def _assigned(state: DataFrame, centroids: np.ndarray, drifts: np.ndarray, first: bool) -> DataFrame:
    """Every vector with its cluster, squared distance and bound after the centroids have moved."""
    width = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("v"), width)
            if first:
                found = [nearest(part, centroids) for part in np.array_split(points, len(points) // 4096 + 1)]
                cluster, own, bound = (np.concatenate(x) for x in zip(*found, strict=True))
                unclear = np.ones(len(points), bool)
            else:
                cluster, own, bound, unclear = assign(points, centroids, batch.column("cluster").to_numpy(), batch.column("bound").to_numpy(), drifts)
            yield pa.record_batch([batch.column("vec_id"), batch.column("v"), pa.array(cluster, pa.int32()), pa.array(own), pa.array(bound), pa.array(unclear)], ["vec_id", "v", "cluster", "distance", "bound", "scanned"])

    return state.mapInArrow(run, "vec_id long, v array<int>, cluster int, distance long, bound double, scanned boolean")

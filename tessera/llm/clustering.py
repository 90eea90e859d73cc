"""Exact k-means on whole-number vectors that skips most distances by Ptolemy's inequality.

For any vector x, centroid c and pivots p, q:

    |x - c| * |p - q| >= | |x - p| * |c - q| - |x - q| * |c - p| |

The distances of every vector to a few fixed pivots are computed once and stored
beside it.  In each round they give a lower bound on the distance to every centroid.
Bounds are rounded down, so a centroid is skipped only if it is surely farther than
one already measured; the others are measured in whole numbers.  The result is
therefore that of comparing every vector with every centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

LARGEST = 1 << 27  # of a component: squared distances of up to 64 components stay below 2**62
SLACK = 1e-12  # far more than the rounding errors of a bound, which are a few times 2**-52


@dataclass
class Pivots:
    """Fixed points, and which pairs of them bound the distance to which centroid."""

    points: np.ndarray

    def __post_init__(self) -> None:
        self.apart = np.sqrt(np.array([squared_distances(self.points, p) for p in self.points]).astype(float))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([squared_distances(vectors, p) for p in self.points], axis=1).astype(float))

    def pairs(self, centroid: np.ndarray, n: int = 3) -> list[tuple[int, int]]:
        """Pairs of the pivot nearest to the centroid with those farthest from it: the closer one pivot, the tighter the bound."""
        near = int(np.argmin(self.distances(centroid[None])[0]))
        return [(near, int(q)) for q in np.argsort(-self.apart[near], kind="stable")[:n] if self.apart[near, q] > 0]


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.square(vectors - point).sum(axis=1)


def lower_bounds(reach: np.ndarray, pivots: Pivots, centroids: np.ndarray) -> np.ndarray:
    """Squared distances from each vector to each centroid, at most; ``reach`` has the vectors' distances to the pivots."""
    to = pivots.distances(centroids)
    low = np.zeros((len(reach), len(centroids)))
    for c, centroid in enumerate(centroids):
        for p, q in pivots.pairs(centroid):
            one, other = reach[:, p] * to[c, q], reach[:, q] * to[c, p]
            np.maximum(low[:, c], (np.abs(one - other) - SLACK * (one + other)) / pivots.apart[p, q], out=low[:, c])
    return np.square(low) * (1 - SLACK)


def nearest(vectors: np.ndarray, reach: np.ndarray, pivots: Pivots, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the smaller number), its squared distance, and how many distances were measured."""
    low = lower_bounds(reach, pivots, centroids)
    first = low.argmin(axis=1)
    owner, best = first.copy(), np.square(vectors - centroids[first]).sum(axis=1)
    measured = len(vectors)
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero((low[:, c] <= best) & (first != c))
        distance = squared_distances(vectors[left], centroid)
        closer = (distance < best[left]) | ((distance == best[left]) & (c < owner[left]))
        owner[left[closer]], best[left[closer]] = c, distance[closer]
        measured += len(left)
    return owner, best, measured


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def _whole_numbers(rows: list[list[float]], scale: int) -> np.ndarray:
    whole = np.floor(np.asarray(rows, float) * scale)
    if len(whole) and np.abs(whole).max() >= LARGEST:
        raise ValueError(f"a component times {scale} reaches {LARGEST}: distances would not fit 64 bits; use a smaller scale")
    return whole.astype(np.int64)


@dataclass
class Clusters:
    """``members``: (id, cluster, distance) per vector, distances squared; ``centroids``: one row of whole numbers each."""

    members: DataFrame
    centroids: np.ndarray


def k_means(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding",
    dims: int = 64, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3,
) -> Clusters:
    """Cluster vectors, each component x taken as floor(scale * x).

    Only vectors of ``dims`` components, none NULL, NaN or infinite, take part.  The
    first centroids are the k of them with the smallest SHA-256 of "seed:id" (rows
    without id come last; of rows with one id, the smaller vector first).  A centroid
    moves to the floor of its members' exact mean, or stays if it has none.  With fewer
    than k vectors there are as many centroids; with none, no members.

    Each round reads the vectors once and sends back k * dims sums from each task, so
    neither a large cluster nor a repeated vector gathers rows anywhere.
    """
    v = F.col(vector)
    usable = (F.size(v) == dims) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    source = vectors.where(v.isNotNull() & usable).select(F.col(id_col).alias("id"), v.cast("array<double>").alias("vector"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    seeds = source.orderBy(drawn.asc_nulls_last(), "vector").limit(k).collect()
    kind = dict(source.dtypes)["id"]
    if not seeds:
        return Clusters(source.sparkSession.createDataFrame([], f"id {kind}, cluster int, distance long"), np.zeros((0, dims), np.int64))
    centroids = _whole_numbers([r["vector"] for r in seeds], scale)
    pivots = Pivots(centroids)
    n_pivots = len(pivots.points)

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            whole = _whole_numbers(flat, scale)
            reach = pivots.distances(whole)
            packed = [pa.array([row.tobytes() for row in rows], pa.binary()) for rows in (whole.astype(np.int32), reach)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *packed], ["id", "vector", "reach"])

    points = stored(source.mapInArrow(prepare, f"id {kind}, vector binary, reach binary"), "vectors")

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return _matrix(batch.column("vector"), np.int32, dims).astype(np.int64), _matrix(batch.column("reach"), float, n_pivots)

    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            n, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                whole, reach = read(batch)
                owner = nearest(whole, reach, pivots, centroids)[0]
                for c in np.unique(owner):
                    n[c] += (owner == c).sum()
                    total[c] += whole[owner == c].sum(axis=0)
            cluster, dim = np.divmod(np.arange(total.size), dims)
            yield pa.RecordBatch.from_arrays(
                [pa.array(cluster), pa.array(dim), pa.array(total.ravel()), pa.array(np.repeat(n, dims))], ["cluster", "dim", "total", "n"])

        parts = points.mapInArrow(add, "cluster long, dim long, total long, n long")
        sums = parts.groupBy("cluster", "dim").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        moved = centroids.copy()
        for r in sums.where("n > 0").collect():  # k * dims rows
            moved[r.cluster, r.dim] = int(r.total) // r.n
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, distance, _ = nearest(*read(batch), pivots, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(owner.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    return Clusters(stored(points.mapInArrow(assign, f"id {kind}, cluster int, distance long"), "clusters"), centroids)


def with_inertia(clusters: Clusters) -> DataFrame:
    """Members with the distance summed over their cluster and over all, and the SHA-256 of their centroid's components."""
    spark = clusters.members.sparkSession
    sums = {r.cluster: int(r.total) for r in clusters.members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, clusters.centroids[c].tolist())).encode()).hexdigest()
    rows = [(c, n, sum(sums.values()), digest(c)) for c, n in sums.items()]  # one per centroid
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clusters.members.join(F.broadcast(facts), "cluster")

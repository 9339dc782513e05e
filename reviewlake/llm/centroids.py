"""Centroid clustering of quantised vectors, exact to the last integer.

Most distances are never computed. A few fixed pivots are chosen, and each
vector's distances to them are kept with it. For a centroid c, a vector v and two
pivots p and s, Ptolemy's inequality gives

    |c - v| * |p - s|  >=  | |c - p| * |v - s|  -  |c - s| * |v - p| |

so only the centroids whose bound doesn't exceed the distance to the most promising
one are measured, in integers. Rounding always lowers a bound, so no centroid that
could be nearest is left out. Each round sends one row of sums per task and
centroid to the aggregate, and only the centroids to the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.session import reliable_checkpoint

#: Centroids, rounds, components of a vector, and the factor that makes them integers.
CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 8, 10, 64, 1024
#: Pivots; every two of them give a bound.
PIVOTS = 5
#: Components are held within this range, so that squared distances fit 64 bits.
LARGEST = 2**27 - 1
#: Relative error that covers the rounding of a bound's few operations.
ROUNDING = 1e-14


def _matrix(column: pa.ListArray, width: int, kind: type) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), width).astype(kind, copy=False)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two integer arrays, pair by pair."""
    gap = a - b
    return np.einsum("ij,ij->i", gap, gap)


def distance_bounds(pivot_gaps: np.ndarray, to_centroids: np.ndarray, to_vectors: np.ndarray) -> np.ndarray:
    """Lower bounds for the distance of each vector (row) to each centroid (column),
    given the distances between the pivots and from them to centroids and vectors."""
    bounds = np.zeros((len(to_vectors), len(to_centroids)))
    for p, s in combinations(range(len(pivot_gaps)), 2):
        if pivot_gaps[p, s]:
            one, two = to_vectors[:, s, None] * to_centroids[:, p], to_vectors[:, p, None] * to_centroids[:, s]
            np.maximum(bounds, (np.abs(one - two) - ROUNDING * (one + two)) / pivot_gaps[p, s], out=bounds)
    return bounds * (1 - ROUNDING)


def nearest(vectors: np.ndarray, centroids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, ties to the smaller number, and the squared distance."""
    rows = np.arange(len(vectors))
    cluster = bounds.argmin(axis=1)
    distance = squared_distances(vectors, centroids[cluster])
    for c in range(len(centroids)):
        left = rows[(bounds[:, c] ** 2 * (1 - ROUNDING) <= distance) & (cluster != c)]
        exact = squared_distances(vectors[left], centroids[c])
        closer = (exact < distance[left]) | ((exact == distance[left]) & (c < cluster[left]))
        cluster[left[closer]], distance[left[closer]] = c, exact[closer]
    return cluster, distance


class _Assigner:
    """Assigns batches of vectors to the given centroids."""

    def __init__(self, pivots: np.ndarray, centroids: np.ndarray):
        lengths = lambda a, b: np.sqrt(np.array([squared_distances(a, row) for row in b], float).reshape(len(b), len(a)))
        self.centroids, self.pivots = centroids, len(pivots)
        self.gaps, self.to_centroids = lengths(pivots, pivots), lengths(pivots, centroids)

    def __call__(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        vectors = _matrix(batch["vector"], self.centroids.shape[1], np.int64)
        bounds = distance_bounds(self.gaps, self.to_centroids, _matrix(batch["pivot_distances"], self.pivots, float))
        return vectors, *nearest(vectors, self.centroids, bounds)


def _quantise(vectors: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    """vec_id and its integer vector, for whole vectors of the right length."""
    clean = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        F.greatest(F.lit(-1e15), F.least(F.lit(1e15), x.cast("double"))) * SCALE))).cast("int")
    return vectors.where((F.size(vector_col) == dims) & clean).select(
        F.col(id_col).alias("vec_id"), F.transform(vector_col, steps).alias("vector"))


def _new_centroids(kept: DataFrame, assign: _Assigner) -> np.ndarray:
    """The mean of each centroid's vectors, rounded down; one without vectors stays."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(assign.centroids), np.zeros(len(assign.centroids), np.int64)
        for batch in batches:
            vectors, cluster, _ = assign(batch)
            np.add.at(sums, cluster, vectors)
            counts += np.bincount(cluster, minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": some, "n": counts[some], "sums": list(sums[some])})

    parts = kept.mapInArrow(work, "cluster long, n long, sums array<long>")
    places = parts.select("cluster", F.col("n"), F.posexplode("sums").alias("place", "part"))
    centroids = assign.centroids.copy()
    for row in places.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        centroids[row.cluster, row.place] = int(row.total) // row.n
    return centroids


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMENSIONS,
                    seed: str = "3", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, cluster, distance (squared, to its centroid),
    cluster_inertia, inertia (distances summed over the cluster and over all) and
    centroid_sha256, a digest of the centroid's components.

    Components x become floor(1024 * x), held within +-LARGEST. Vectors of another
    length, null, or with a null or non-finite component take no part. The first
    centroids are the vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256;
    fewer vectors give fewer centroids. A repeated row counts, and is answered, each
    time; a row without an id never is a first centroid unless ids run out. An inertia
    too large for a long is null.
    """
    whole = _quantise(vectors, id_col, vector_col, dims)
    order = [F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256).asc_nulls_last(), F.col("vector").asc()]
    first = np.array([r.vector for r in whole.orderBy(*order).limit(max(clusters, PIVOTS)).collect()], np.int64).reshape(-1, dims)
    # The pivots stay where the first centroids start.
    pivots, centroids = first[:PIVOTS], first[:clusters]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], dims, np.int64)
            gaps = np.sqrt(np.array([squared_distances(rows, p) for p in pivots], float)).T.ravel()
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(gaps))],
                                             ["vec_id", "vector", "pivot_distances"])

    id_type = vectors.schema[id_col].dataType.simpleString()
    kept = reliable_checkpoint(whole.mapInArrow(measure, f"vec_id {id_type}, vector array<int>, pivot_distances array<double>"))
    for _ in range(rounds if len(first) else 0):
        centroids = _new_centroids(kept, _Assigner(pivots, centroids))
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    final = _Assigner(pivots, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = final(batch)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = reliable_checkpoint(kept.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance long"))
    sums = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    as_long = lambda n: n if n < 2**63 else None
    inertia = as_long(sum(sums.values()))
    named = vectors.sparkSession.createDataFrame(
        [(c, as_long(total), inertia, digests[c]) for c, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def run_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector."""
    return cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

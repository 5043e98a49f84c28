"""Groups of vectors around centroids, in whole numbers, so that every run gives the same groups.

The nearest centroid is found by Orchard's search. Each centroid has a list of all
others, nearest first. A vector walks the list of the best centroid so far and jumps to
a closer one's list whenever it finds it; what it has visited it skips. By the triangle
inequality a centroid more than twice as far from the best one as the vector can't be
nearer, so there the walk ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.llm import shards as S

DIMENSIONS, SCALE = 64, 64

CENTROIDS, ROUNDS, SEED = 16, 3, 1

#: Scaled components stay below it, so that squared distances fit in 64 bits.
LIMIT = 1 << 27


def squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
    n, k = len(vectors), len(centroids)
    between = squared(centroids[:, None] - centroids)
    others = np.argsort(between, axis=1, kind="stable")
    # A quarter of the square belongs to half the distance; rounded up, as an equally near centroid counts.
    half = -(-between // 4)
    best, place, visited = np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros((n, k), bool)
    distance = squared(vectors - centroids[0])
    visited[:, 0] = True
    walking = np.arange(n)
    while len(walking):
        at = best[walking]
        other = others[at, place[walking]]
        within = half[at, other] <= distance[walking]
        walking, other = walking[within], other[within]
        place[walking] += 1
        new = ~visited[walking, other]
        at, other = walking[new], other[new]
        visited[at, other] = True
        found = squared(vectors[at] - centroids[other])
        closer = (found < distance[at]) | ((found == distance[at]) & (other < best[at]))
        at = at[closer]
        best[at], distance[at], place[at] = other[closer], found[closer], 0
        walking = walking[place[walking] < k]
    return best, distance


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and vector: components times ``scale``, rounded down. Rows that have no such vector are left out."""
    values = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LIMIT, F.lit(False)))
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(values, lambda x: F.floor(x)).alias("vector"))


def first_centroids(whole: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest checksum of their ids; those without an id come last."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.orderBy(key.asc_nulls_last(), "vector").limit(count).collect()
    return np.array([r.vector for r in rows], np.int64)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def moved(whole: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of its vectors, rounded down; one without vectors stays."""
    dimensions = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            vectors = _matrix(batch["vector"], dimensions)
            cluster = nearest(vectors, centroids)[0]
            np.add.at(total, cluster, vectors)
            count += np.bincount(cluster, minlength=len(count))
        rows = np.flatnonzero(count)
        yield pa.record_batch({"cluster": pa.array(rows, pa.int32()), "vectors": pa.array(count[rows]), "total": pa.array(total[rows].tolist(), pa.list_(pa.int64()))})

    sums = whole.select("vector").mapInArrow(add_up, "cluster int, vectors bigint, total array<bigint>")
    found = sums.select("cluster", "vectors", F.posexplode("total").alias("at", "total")).groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("vectors").alias("vectors"))
    out = centroids.copy()
    for row in found.collect():  # one row for each component of each centroid
        out[row.cluster, row["at"]] = row.total // row.vectors
    return out


def cluster_vectors(vectors: DataFrame, centroids: int = CENTROIDS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, scale: int = SCALE, seed: int = SEED) -> DataFrame:
    """The cluster of each vector after some rounds of moving the centroids.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Vectors of another
    length, with components that are null or not finite, or as large as ``LIMIT`` once
    scaled, are left out. Rows that share an id are vectors of their own. If there are
    fewer vectors than centroids, each starts as one. Returns a row for each vector:
    vec_id, cluster, distance (squared, in scaled units), cluster_inertia and inertia
    (distances summed over the cluster and over all) and centroid (the cluster's final
    one).
    """
    whole = whole_vectors(vectors, dimensions, scale)
    places = first_centroids(whole, centroids, seed)
    if not len(places):
        return whole.select("vec_id", F.lit(0).alias("cluster"), *(F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")), F.col("vector").alias("centroid"))
    for _ in range(rounds):
        places = moved(whole, places)

    def assign(batch: pa.RecordBatch) -> pa.RecordBatch:
        cluster, distance = nearest(_matrix(batch["vector"], dimensions), places)
        return pa.record_batch({"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": pa.array(distance)})

    found = S.written(whole.mapInArrow(S.batches(assign), "vec_id bigint, cluster int, distance bigint"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(c, i, sum(inertia.values()), places[c].tolist()) for c, i in inertia.items()]
    about = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    # One row for each centroid.
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each embedding, how tight clusters are, and a digest of each one's centroid."""
    found = cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))

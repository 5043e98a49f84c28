"""Clustering against a plain version in Python's whole numbers; all vectors are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from staffline.llm import centroids


def plain(rows, count, rounds, size):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    key = lambda row: (row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest(), row[1])
    places = [v for _, v in sorted(kept, key=key)[:count]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(places))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        places = [[sum(x) // len(groups[k]) for x in zip(*groups[k], strict=True)] if k in groups else c for k, c in enumerate(places)]
    return sorted(((i, nearest(v)[1], nearest(v)[0], places[nearest(v)[1]]) for i, v in kept), key=str)


def test_clusters_equal_those_of_all_distances(spark):
    draw = random.Random(5)
    vector = lambda: [draw.choice([-1.5, -0.3, 0.0, 0.01, 0.7, 2.0]) for _ in range(3)]
    rows = [(i, vector()) for i in range(300)]
    rows += [(1, vector()), (2, rows[2][1]), (None, vector()), (400, None), (401, [1.0, 2.0]), (402, [1.0, None, 2.0]), (403, [math.inf, 0.0, 0.0]), (404, [math.nan, 0.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"cluster": F.lit("x"), "vector": F.lit(1)}).repartition(3)
    stored = [(r.vec_id, r.embedding) for r in vectors.collect()]
    for count in (1, 16, 500):
        got = centroids.cluster_vectors(vectors, count, dimensions=3).collect()
        assert sorted(((r.vec_id, r.cluster, r.distance, r.centroid) for r in got), key=str) == plain(stored, count, 3, 3)
        inertia = {k: sum(r.distance for r in got if r.cluster == k) for k in {r.cluster for r in got}}
        assert all((r.cluster_inertia, r.inertia) == (inertia[r.cluster], sum(inertia.values())) for r in got)
    assert centroids.cluster_vectors(vectors.where("false")).count() == 0


def test_search_finds_the_first_of_equally_near_centroids():
    draw = np.random.default_rng(1)
    for _ in range(50):
        vectors, places = draw.integers(-3, 4, (200, 2)), draw.integers(-3, 4, (draw.integers(1, 20), 2))
        distance = ((vectors[:, None] - places) ** 2).sum(axis=2)
        best, found = centroids.nearest(vectors, places)
        assert (best == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()

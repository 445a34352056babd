"""Clustering around centroids against a plain nearest-centroid search."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from wakeline.llm import centroids


def expected(rows: list[tuple], k: int, rounds: int) -> tuple[dict, np.ndarray]:
    kept = {i: np.array([math.floor(4 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    places = np.array([kept[i] for i in first])

    def nearest(p):
        away = ((places - p) ** 2).sum(axis=1)
        return int(away.argmin()), int(away.min())

    for _ in range(rounds):
        held = [[] for _ in places]
        for p in kept.values():
            held[nearest(p)[0]].append(p)
        places = np.array([np.sum(h, axis=0) // len(h) if h else c for h, c in zip(held, places)])
    return {i: nearest(p) for i, p in kept.items()}, places


def test_clusters_match_plain_search(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([rng.gauss(0, 1), 0.25, -3.0]) for _ in range(3)], "clash") for i in range(400)]
    rows += [(i, [0.5, 0.5, 0.5], None) for i in range(400, 480)]
    # Made up for the test: vectors that can't be used.
    rows += [(900, None, None), (901, [], None), (902, [1.0, None, 2.0], None), (903, [1.0, float("nan"), 2.0], None),
             (904, [float("inf"), 0.0, 0.0], None), (905, [1.0, 2.0], None)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster string").repartition(3)
    for k in (1, 2, 16):
        found, places = centroids.cluster(vectors, k, 3, size=3, scale=4)
        want, want_places = expected([(r["vec_id"], r["embedding"]) for r in vectors.collect()], k, 3)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found.collect()} == want
        assert places.tolist() == want_places.tolist()


def test_few_and_no_vectors(spark):
    one = spark.createDataFrame([(7, [1e30, 0.0])], "vec_id long, embedding array<float>")
    found, places = centroids.cluster(one, size=2)
    assert [tuple(r) for r in found.collect()] == [(7, 0, 0)] and len(places) == 1
    found, places = centroids.cluster(one.filter(F.lit(False)), size=2)
    assert found.count() == 0 and len(places) == 0


def test_equally_near_centroids_go_by_number():
    found = centroids.Centroids(np.array([[8, 0], [0, 0], [4, 4], [4, 4]]))
    at, away = found.nearest(np.array([[4, 0], [4, 4], [0, 4]]))
    assert at.tolist() == [0, 2, 1] and away.tolist() == [16, 0, 16]

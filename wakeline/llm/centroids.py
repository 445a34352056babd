"""Clustering of vectors around centroids: Orchard search.

Every centroid keeps a list of the others, nearest first.  A vector starts at
one centroid and walks along its list.  When it meets a closer centroid, it
goes on with that one's list.  A centroid more than twice as far away from the
current one as the vector is can't be closer, and neither can those behind it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .words import read

# Larger components count as this, so that squared distances fit 64 bits for up to 1,024 of them.
LARGEST = 1 << 25
ROWS = 4096


class Centroids:
    """Integer centroids, one a row, with their sorted neighbour lists."""

    def __init__(self, places: np.ndarray):
        self.places = places
        apart = ((places[:, None] - places[None]) ** 2).sum(axis=2)
        self.near = np.argsort(apart, axis=1, kind="stable")
        # A quarter of the squared distance, rounded up, beside the squared distance of a vector:
        # the same as twice that distance beside the whole one.  The last entry ends every list.
        self.reach = np.append(-(-np.take_along_axis(apart, self.near, 1) // 4),
                               np.full((len(places), 1), np.iinfo(np.int64).max), axis=1)
        self.start = int(apart.max(axis=1).argmin())

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every point, the smaller number of equals, and the squared distance."""
        at = np.full(len(points), self.start)
        best = ((points - self.places[self.start]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), len(self.places)), dtype=bool)
        seen[:, self.start] = True
        step = np.zeros(len(points), dtype=np.int64)
        live = np.arange(len(points))
        while True:
            live = live[self.reach[at[live], step[live]] <= best[live]]
            if not len(live):
                return at, best
            other = self.near[at[live], step[live]]
            step[live] += 1
            new = ~seen[live, other]
            rows, other = live[new], other[new]
            seen[rows, other] = True
            away = ((points[rows] - self.places[other]) ** 2).sum(axis=1)
            closer = (away < best[rows]) | ((away == best[rows]) & (other < at[rows]))
            rows = rows[closer]
            at[rows], best[rows], step[rows] = other[closer], away[closer], 0


def whole_points(vectors: DataFrame, vec_id: str, vector: str, size: int, scale: int) -> DataFrame:
    """(vec_id, point): vectors of ``size`` finite components, as whole numbers floor(scale * x)."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def whole(x: Column) -> Column:
        return F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")

    given = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"))
    return (given.filter((F.size("vector") == size) & F.forall("vector", finite))
            .select("vec_id", F.transform("vector", whole).alias("point")))


def _points(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)


def _moved(points: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the rounded-down mean of its points; one without points stays."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(centroids.places)
        count = np.zeros(len(total), dtype=np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = _points(batch.slice(begin, ROWS))
                at, _ = centroids.nearest(part)
                np.add.at(total, at, part)
                count += np.bincount(at, minlength=len(total))
        cluster, axis = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"cluster": cluster.ravel(), "axis": axis.ravel(),
                                          "total": total.ravel(), "n": count[cluster.ravel()]})

    sums = points.mapInArrow(run, "cluster long, axis long, total long, n long").groupBy("cluster", "axis").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    places = centroids.places.copy()
    for cluster, axis, total, n in sums.filter("n > 0").collect():     # one row per component of a centroid
        places[cluster, axis] = int(total) // n
    return Centroids(places)


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, vec_id: str = "vec_id",
            vector: str = "embedding", size: int = 64, scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors around ``k`` centroids that move ``rounds`` times.

    Returns (vec_id, cluster, distance) for each vector kept, with the squared
    distance to its centroid, and the centroids.  Vectors of another size, or
    with a missing or infinite component, are left out.  Components are whole
    numbers, floor(scale * x), so sums don't depend on their order and reruns agree.
    The first centroids are the vectors whose ids have the smallest SHA-256 after ``seed``.
    Without vectors there are no centroids; with fewer than ``k``, each is one.
    """
    points = stored(whole_points(vectors, vec_id, vector, size, scale), "points")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("")))
    first = points.orderBy(F.sha2(name, 256), "point").limit(k).collect()
    if not first:
        return points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), \
            np.zeros((0, size), dtype=np.int64)
    centroids = Centroids(np.array([r["point"] for r in first], dtype=np.int64))
    for _ in range(rounds):
        centroids = _moved(points, centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                at, away = centroids.nearest(_points(part))
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(at, pa.int32()), pa.array(away)],
                                                 ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    found = points.mapInArrow(run, f"vec_id {kind}, cluster int, distance long")
    return stored(found, "clusters"), centroids.places


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every row of ``embeddings``, with the spread of the cluster and of all."""
    found, places = cluster(read(spark, root, "embeddings"))
    spread = {r["cluster"]: int(r["spread"]) for r in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    names = [",".join(map(str, p)) for p in places.tolist()]

    def of_cluster(values: list, kind: str) -> Column:
        return F.get(F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>"), F.col("cluster"))

    return found.select("vec_id", "cluster", "distance",
                        of_cluster([spread.get(i, 0) for i in range(len(places))], "long").alias("cluster_inertia"),
                        F.lit(sum(spread.values())).cast("long").alias("inertia"),
                        F.sha2(of_cluster(names, "string"), 256).alias("centroid_sha256"))

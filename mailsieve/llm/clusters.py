"""K-means in whole numbers, with most distances never computed.

The vectors are rotated to their principal axes once. Kept are the leading coordinates and
the length of what remains. For a vector and a centroid, the squared distance of the leading
coordinates plus the squared difference of the remaining lengths is never above the true
squared distance. Centroids beyond reach by that bound are left out; the others are compared
in whole numbers, so every assignment is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.llm.texts import written
from mailsieve.llm.vectors import lists, matrix, usable, whole

#: Leading coordinates that are compared before whole vectors are.
LEADING = 16

RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"


@dataclass(frozen=True)
class Centroids:
    """Centroids in whole numbers, and as the rotated vectors are kept."""

    whole: np.ndarray
    leading: np.ndarray
    rest: np.ndarray

    @staticmethod
    def of(rows: np.ndarray, axes: np.ndarray) -> Centroids:
        return Centroids(rows, *rotated(rows, axes))

    def nearest(self, rows: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest centroid, the first of equal ones."""
        size = (leading ** 2).sum(1) + rest ** 2
        sizes = (self.leading ** 2).sum(1) + self.rest ** 2
        bound = (size[:, None] + sizes - 2 * leading @ self.leading.T - 2 * rest[:, None] * self.rest
                 - 1e-9 * (size[:, None] + sizes + 1))  # for rounding
        likely = bound.argmin(1)
        reach = ((rows - self.whole[likely]) ** 2).sum(1)
        row, centroid = np.nonzero(bound <= reach[:, None])
        distance = np.full(bound.shape, np.iinfo(np.int64).max)
        distance[row, centroid] = ((rows[row] - self.whole[centroid]) ** 2).sum(1)
        return distance.argmin(1), distance.min(1)


def rotated(rows: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading coordinates on ``axes``, and the length of the remaining part."""
    turned = rows @ axes
    return turned[:, :LEADING], np.linalg.norm(turned[:, LEADING:], axis=1)


def principal_axes(points: DataFrame, dimensions: int) -> np.ndarray:
    """Orthogonal axes, that of the largest variance first. Any would give right bounds."""
    vectors = points.select(array_to_vector(F.col("vector").cast("array<double>")).alias("v"))
    if len(vectors.take(2)) < 2:
        return np.eye(dimensions)
    return PCA(k=dimensions, inputCol="v", outputCol="turned").fit(vectors).pc.toArray()


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return matrix(batch.column("vector")), matrix(batch.column("leading"), float), batch.column("rest").to_numpy()


def _moved(points: DataFrame, centroids: Centroids) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    A task adds up its vectors and passes on one row for each centroid.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros_like(centroids.whole), np.zeros(len(centroids.whole), np.int64)
        for batch in batches:
            if len(batch):
                rows, *kept = _columns(batch)
                cluster, _ = centroids.nearest(rows, *kept)
                np.add.at(totals, cluster, rows)
                sizes += np.bincount(cluster, minlength=len(sizes))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sizes))), pa.array(sizes), lists(totals)], ["cluster", "n", "total"])

    parts = points.mapInArrow(run, "cluster long, n long, total array<long>")
    sums = (parts.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos")
            .agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")).where("n > 0"))
    moved = centroids.whole.copy()
    for row in sums.collect():
        moved[row["cluster"], row["pos"]] = int(row["total"]) // row["n"]
    return moved


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, scale: int = 1024, dimensions: int = 64,
            seed: int = 3) -> DataFrame:
    """K-means over the ``embedding`` column of ``vectors``, in steps of ``1 / scale``.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the centroid), ``cluster_inertia`` and
    ``inertia`` (its sums over the cluster and over all) and ``centroid``, in whole numbers.

    The first centroids are the vectors with the smallest SHA-256 of ``seed:vec_id``. Each
    round assigns all vectors, ties to the lower cluster, and moves the centroids to the
    means. Vectors of other than ``dimensions`` components have no row in the result, nor
    have those with null, non-finite or (at 2**24 steps and more) very large ones. Equal rows
    count one by one. Fewer vectors than ``clusters`` make fewer clusters.
    """
    spark = vectors.sparkSession
    kept = vectors.where((F.size("embedding") == dimensions) & usable(F.col("embedding"), scale))
    points = written(kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole(F.col("embedding"), scale).alias("vector")), "clusters")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).toArrow()
    if not len(first):
        return spark.createDataFrame([], RESULT)
    axes = principal_axes(points, dimensions)

    def turn(batches):
        for batch in batches:
            leading, rest = rotated(matrix(batch.column("vector")), axes)
            yield pa.RecordBatch.from_arrays([*batch.columns, lists(leading), pa.array(rest)], ["vec_id", "vector", "leading", "rest"])

    points = written(points.mapInArrow(turn, "vec_id long, vector array<int>, leading array<double>, rest double"), "clusters")
    centroids = Centroids.of(matrix(first.column("vector")), axes)
    for _ in range(rounds):
        centroids = Centroids.of(_moved(points, centroids), axes)

    def assign(batches):
        for batch in batches:
            number, distance = centroids.nearest(*_columns(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(number, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = written(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    found = spark.createDataFrame([(c, i, sum(inertia.values()), centroids.whole[c].tolist()) for c, i in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

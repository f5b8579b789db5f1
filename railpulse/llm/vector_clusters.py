"""Clusters of vectors around centroids, with most centroids ruled out by distances to a few pivots.

The pivots span a simplex. A vector's distances to them fix where it stands over that simplex: the
coordinates of an apex. The distance between two apexes is never larger than that of their vectors, and
with one apex mirrored below the simplex it is never smaller. A centroid whose lower bound exceeds the
upper bound of another cannot be the nearest. Whole-number distances decide among the rest.

Apexes of the vectors are stored once and serve every round. One row of sums per centroid passes the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.vector_codes import digest
from railpulse.llm.whole_vectors import GroupSums, complete, matrix, moved_means, squared_distances, whole
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

# Vectors looked at for pivots, besides the first centroids.
PIVOT_CANDIDATES = 64
# A pivot must stand this far above the simplex of the earlier ones, as a share of its distance to the first.
LEAST_HEIGHT = 0.05


class Simplex:
    """The simplex spanned by up to ``most`` of the ``candidates``, each one well outside the span of the earlier ones."""

    def __init__(self, candidates: np.ndarray, most: int):
        self.pivots, self.corners, self.inverse = candidates[:1], np.zeros((0, 0)), np.zeros((0, 0))
        for point in candidates[1:]:
            if len(self.pivots) == most:
                break
            apex = self.apexes(point[None])[0]
            if apex[-1] > LEAST_HEIGHT * np.linalg.norm(apex):
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self.pivots, self.inverse = np.vstack([self.pivots, point]), np.linalg.inv(self.corners)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """Coordinates of each point along the simplex, and its height above it, from its distances to the pivots."""
        to_pivots = squared_distances(points, self.pivots)
        between = (to_pivots[:, :1] + (self.corners**2).sum(axis=1) - to_pivots[:, 1:]) / 2
        along = between @ self.inverse.T
        height = np.sqrt(np.maximum(to_pivots[:, 0] - (along**2).sum(axis=1), 0))
        return np.column_stack([along, height])


def nearest_centroids(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
                      simplex: Simplex) -> tuple[np.ndarray, np.ndarray, int]:
    """The nearest centroid of each point, the squared distance, and how many distances were computed.

    Ties go to the smaller number. The bounds are widened a little, far more than they can be off by rounding.
    """
    targets = simplex.apexes(centroids)
    along = squared_distances(apexes[:, :-1], targets[:, :-1])
    lower = along + (apexes[:, -1:] - targets[:, -1]) ** 2
    upper = along + (apexes[:, -1:] + targets[:, -1]) ** 2
    slack = 1e-6 * ((apexes**2).sum(axis=1)[:, None] + (targets**2).sum(axis=1).max()) + 1e-3
    possible = lower <= upper.min(axis=1)[:, None] + slack
    distance = np.full(possible.shape, np.inf)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        distance[rows, number] = ((points[rows] - centroid) ** 2).sum(axis=1)
    nearest = distance.argmin(axis=1)
    return nearest, distance[np.arange(len(points)), nearest], int(possible.sum())


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", length: int = 64, centroids: int = 16,
            rounds: int = 3, scale: int = 64, pivots: int = 8, seed: int = 1) -> tuple[DataFrame, np.ndarray]:
    """``key``, ``cluster`` and squared ``distance`` of every vector, and the final centroids.

    Components are scaled and rounded down to whole numbers, which must stay below 2^22. The centroids
    start as the vectors whose keys come first by SHA-256 of seed and key; rows without a key come last,
    equal keys are ordered by vector, and repeated rows count each time. A mean is rounded down; a
    centroid without vectors stays.

    Vectors that are null, hold null or non-finite components or have another length take no part.
    """
    spark = vectors.sparkSession
    rows = vectors.where(complete(vector) & (F.size(vector) == length)).select(F.col(key).alias("id"), whole(vector, scale).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = rows.orderBy(order.asc_nulls_last(), "vector").limit(centroids + PIVOT_CANDIDATES).collect()
    if not drawn:
        return rows.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), np.zeros((0, length))
    drawn = np.array([r.vector for r in drawn], float)
    now, simplex = drawn[:centroids], Simplex(np.roll(drawn, -centroids, axis=0), pivots)
    kind = rows.schema["id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(matrix(batch["vector"], length))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], batch["vector"], pa.array(apexes.tolist(), pa.list_(pa.float64()))], ["id", "vector", "apex"])

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            if len(batch):
                points = matrix(batch["vector"], length)
                apexes = batch["apex"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                yield batch, points, *nearest_centroids(points, apexes, now, simplex)[:2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = GroupSums(len(now), length)
        for _, points, nearest, distance in assigned(batches):
            total.add(nearest, points, distance)
        yield from total.rows()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, nearest, distance in assigned(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(nearest, pa.int32()), pa.array(distance.astype(np.int64))],
                                             ["id", "cluster", "distance"])

    rows = materialize(rows.mapInArrow(project, f"id {kind}, vector array<int>, apex array<double>"), spark, "vector-apexes")
    for _ in range(rounds):
        now, _ = moved_means(rows.select("vector", "apex").mapInArrow(sums, GroupSums.SCHEMA), now)
    found = materialize(rows.mapInArrow(members, f"id {kind}, cluster int, distance long"), spark, "vector-clusters")
    return found.withColumnRenamed("id", key), now


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of the folder's ``embeddings`` with the summed distances of each cluster and of all."""
    found, centroids = cluster(read_table(spark, table_path(folder, "embeddings")))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(number, inertia.get(number, 0), sum(inertia.values()), digest(c)) for number, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

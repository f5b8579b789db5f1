"""Short codes for vectors: each part of a vector is replaced by the number of the nearest codebook entry.

The codebooks are learned by k-means with balls. An entry with the parts assigned to it is a ball, whose
radius tells which entries can take parts from it. A part that lies closer to its entry than half way to
the nearest of these neighbours cannot change, so it is skipped. The others lie in rings around the
entry, and a part is compared only with the neighbours that its ring can reach.

The table of parts is written after each round. Only codebooks and one row of sums per entry pass the
driver; their size does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.whole_vectors import GroupSums, complete, matrix, moved_means, squared_distances, whole
from railpulse.operators.ranking import small_table
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

# The first ring around an entry holds parts that reach this many neighbours at most; each next ring four times as many.
INNER_RING = 4


class Balls:
    """The entries of one codebook with the neighbours of each, nearest first.

    Every part of entry i lies within ``radii[i]`` of it, so an entry more than twice as far away is no neighbour.
    """

    def __init__(self, entries: np.ndarray, radii: np.ndarray):
        self.entries = entries
        apart = squared_distances(entries, entries)
        np.fill_diagonal(apart, np.inf)
        order = np.argsort(apart, axis=1, kind="stable")
        apart = np.take_along_axis(apart, order, axis=1)
        near = ((apart <= 4 * radii[:, None] ** 2 * (1 + 1e-9) + 1) & np.isfinite(apart)).sum(axis=1)
        self.neighbours = [row[:n] for row, n in zip(order, near)]
        self.apart = [row[:n] for row, n in zip(apart, near)]

    def assign(self, parts: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part and the squared distance; ties go to the smaller number.

        ``before`` holds the entry whose ball each part belongs to.
        """
        nearest, distance = before.copy(), ((parts - self.entries[before]) ** 2).sum(axis=1)
        by_ball = np.argsort(before, kind="stable")
        balls, starts = np.unique(before[by_ball], return_index=True)
        for ball, rows in zip(balls, np.split(by_ball, starts[1:])):
            reached = np.searchsorted(self.apart[ball], 4 * distance[rows], side="right")
            inner, outer = 0, INNER_RING
            while inner < reached.max():
                ring = rows[(reached > inner) & (reached <= outer)]
                if len(ring):
                    others = np.sort(self.neighbours[ball][:outer])
                    found = squared_distances(parts[ring], self.entries[others])
                    best = found.argmin(axis=1)
                    least, best = found[np.arange(len(ring)), best], others[best]
                    moves = (least < distance[ring]) | ((least == distance[ring]) & (best < ball))
                    nearest[ring[moves]], distance[ring[moves]] = best[moves], least[moves]
                inner, outer = outer, 4 * outer
        return nearest, distance


def learn_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", carry: tuple[str, ...] = (),
                parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of parts, entries and components.

    The codes have the columns ``key``, those named in ``carry``, ``codes`` (one byte per part) and ``error``
    (the squared distance between the scaled vector and its entries). Components are scaled and rounded
    down to whole numbers, which must stay below 2^22. The codebooks start as the vectors with the
    smallest keys; rows without a key come last, equal keys are ordered by vector, and repeated rows
    count each time.

    Vectors that are null, hold null or non-finite components, or differ in length from the first one
    take no part. The result is empty if that length cannot be cut into ``parts``.
    """
    assert entries <= 256, "a code has one byte per part"
    spark = vectors.sparkSession
    rows = vectors.where(complete(vector)).select(
        F.col(key).alias("id"), F.struct(F.lit(0).alias("none"), *[F.col(c) for c in carry]).alias("carried"),
        whole(vector, scale).alias("vector"))
    order = [F.col("id").asc_nulls_last(), "vector"]
    top = rows.orderBy(*order).select(F.size("vector")).first()
    length = top[0] if top and top[0] % parts == 0 else 0
    rows = rows.where(F.size("vector") == length) if length else rows.limit(0)
    first = [r.vector for r in rows.orderBy(*order).select("vector").limit(entries).collect()]
    width, size = length // parts, len(first)
    books = np.array(first, float).reshape(size, parts, width).transpose(1, 0, 2)
    radii = np.full((parts, size), np.inf)
    schema = "id {}, carried {}, vector array<int>, codes binary, distances array<long>".format(
        *[rows.schema[c].dataType.simpleString() for c in ("id", "carried")])

    def assigned(rows: DataFrame, books: np.ndarray, radii: np.ndarray, name: str) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            balls = [Balls(*book) for book in zip(books, radii)]
            for batch in batches:
                if len(batch):
                    cut = matrix(batch["vector"], length).reshape(-1, parts, width)
                    before = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(int)
                    found = [ball.assign(cut[:, i], before[:, i]) for i, ball in enumerate(balls)]
                    codes = np.stack([f[0] for f in found], axis=1).astype(np.uint8)
                    distances = np.stack([f[1] for f in found], axis=1).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"], batch["carried"], batch["vector"], pa.array([c.tobytes() for c in codes], pa.binary()),
                         pa.array(distances.tolist(), pa.list_(pa.int64()))],
                        ["id", "carried", "vector", "codes", "distances"])

        return materialize(rows.mapInArrow(assign, schema), spark, name)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = GroupSums(parts * size, width)
        for batch in batches:
            if len(batch):
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                total.add((codes + np.arange(parts) * size).ravel(), matrix(batch["vector"], length).reshape(-1, width),
                          batch["distances"].flatten().to_numpy(zero_copy_only=False))
        yield from total.rows()

    rows = rows.withColumn("codes", F.lit(bytearray(parts)))
    for done in range(rounds if length else 0):
        rows = assigned(rows, books, radii, f"vector-codes-{done}")
        flat = books.reshape(-1, width)
        means, farthest = moved_means(rows.select("vector", "codes", "distances").mapInArrow(sums, GroupSums.SCHEMA), flat)
        moved = np.sqrt(((means - flat) ** 2).sum(axis=1))
        books, radii = means.reshape(books.shape), (np.sqrt(farthest) + moved).reshape(radii.shape)
    rows = assigned(rows, books, radii, "vector-codes")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    return rows.select(F.col("id").alias(key), *[F.col("carried")[c].alias(c) for c in carry], "codes", error.alias("error")), books


def digest(numbers: np.ndarray) -> str:
    """SHA-256 of whole numbers written in decimal and joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for x in numbers.ravel()).encode()).hexdigest()


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the folder's ``embeddings`` with the error of each vector and of each label."""
    codes, books = learn_codes(read_table(spark, table_path(folder, "embeddings")), carry=("label",))
    by_label = small_table(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256"))

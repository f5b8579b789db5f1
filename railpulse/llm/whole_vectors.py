"""Vectors of whole numbers. Their sums and squared distances are exact, whatever the order of adding up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Differences of components below this, squared and added up, fit the 53 exact bits of a double for up to 64 components.
LARGEST = 2**22


def complete(vector: str) -> Column:
    """Whether a vector exists and holds finite numbers only."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))


def whole(vector: str, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row per vector of an Arrow column whose vectors all have ``width`` components."""
    numbers = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(float)
    if np.abs(numbers).max(initial=0) >= LARGEST:
        raise ValueError(f"scaled vector components must stay below {LARGEST}")
    return numbers


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of every point to every other one."""
    return (points**2).sum(axis=1)[:, None] - 2 * (points @ others.T) + (others**2).sum(axis=1)


class GroupSums:
    """Componentwise sums, sizes and largest values of numbered groups of vectors, within one task."""

    SCHEMA = "place int, size long, farthest double, sums array<long>"

    def __init__(self, groups: int, width: int):
        self.sums, self.sizes = np.zeros((groups, width), np.int64), np.zeros(groups, np.int64)
        self.farthest = np.zeros(groups)

    def add(self, places: np.ndarray, vectors: np.ndarray, distances: np.ndarray) -> None:
        np.add.at(self.sums, places, vectors.astype(np.int64))
        np.add.at(self.sizes, places, 1)
        np.maximum.at(self.farthest, places, distances)

    def rows(self) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(self.sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(self.sizes[used]), pa.array(self.farthest[used]),
             pa.array(self.sums[used].tolist(), pa.list_(pa.int64()))], ["place", "size", "farthest", "sums"])


def moved_means(partial: DataFrame, means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The means of all groups, rounded down, and each group's largest distance.

    ``partial`` holds the ``GroupSums`` of all tasks; one row per group reaches the driver. A group
    without vectors keeps its row of ``means``.
    """
    means, farthest = means.copy(), np.zeros(len(means))
    sums = F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(means.shape[1])])
    for row in partial.groupBy("place").agg(F.sum("size"), F.max("farthest"), sums).collect():
        means[row[0]] = [total // row[1] for total in row[3]]
        farthest[row[0]] = row[2]
    return means, farthest

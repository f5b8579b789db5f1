"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. Vectors with a pivot in common stand in that
pivot's inverted file. A query reads the files of its own nearest pivots, ranks what it finds by the
footrule distance between the two orders, and compares the best of them exactly.

The index is split into shards of bounded size, each with pivots of its own, as search engines do.
Every shard answers every query, and the best answers are merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

SHARD_ROWS = 2048
QUERY_BLOCK = 4096


class PermutationIndex:
    """Inverted files of pivots over the rows of ``vectors``, which must be of length 1.

    The first ``pivots`` rows are the pivots, so the rows should come in random order. ``near`` of
    them represent each vector.
    """

    def __init__(self, vectors: np.ndarray, pivots: int = 128, near: int = 32):
        self.vectors, self.pivots = vectors, vectors[:pivots]
        self.near = min(near, len(self.pivots))
        order = self.order(vectors)
        row, place = np.repeat(np.arange(len(vectors)), self.near), np.tile(np.arange(self.near), len(vectors))
        by_pivot = np.argsort(order.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(self.pivots)))[:-1]
        self.files = list(zip(np.split(row[by_pivot], ends), np.split(place[by_pivot], ends)))

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """The nearest pivots of each vector, nearest first."""
        return np.argsort(-(vectors @ self.pivots.T), axis=1, kind="stable")[:, :self.near]

    def search(self, queries: np.ndarray, share: float) -> list[np.ndarray]:
        """For each query the rows with the smallest footrule distance, ``share`` of all.

        The distance between two orders is a constant less twice the sum of ``near - max(places)`` over
        the pivots that both have, so adding that up along the inverted files ranks the rows.
        """
        most = max(64, math.ceil(share * len(self.vectors)))
        found = []
        for pivots in self.order(queries):
            common = np.zeros(len(self.vectors), np.int32)
            for place, pivot in enumerate(pivots):
                rows, places = self.files[pivot]
                common[rows] += self.near - np.maximum(places, place)
            found.append(np.argpartition(-common, most - 1)[:most] if most < len(common) else np.arange(len(common)))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: some components, all finite, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 5, share: float = 0.35, key: str = "vec_id",
            vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest found for every row where ``queries`` holds: query_id, rank, ``key``, score.

    The score is the cosine in double precision; equal scores are ordered by ``key``. A row never finds
    itself. Vectors without a direction and rows without a key take no part; an id that is stored more
    than once counts once, with its smallest vector. Vectors are compared with those of equal length.
    ``share`` of each shard is compared exactly: more finds more neighbours and takes longer.

    Of equal vectors only the k + 1 with the smallest keys can be among anyone's nearest, so large
    groups of copies shrink before they are moved.
    """
    numbers = F.transform(vector, lambda x: x.cast("double"))
    rows = (vectors.where(F.col(key).isNotNull() & usable(F.col(vector))).groupBy(F.col(key).alias("id"))
            .agg(F.min(numbers).alias("vector"), F.max(queries).alias("asks")))
    rows = materialize(rows, name="vectors")
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    indexed = materialize(indexed.select("id", "vector"), name="indexed-vectors")
    shards = max(1, math.ceil(indexed.count() / shard_rows))
    asking = rows.where("asks")
    blocks = max(1, math.ceil(asking.count() / QUERY_BLOCK))
    size = F.size("vector").alias("size")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    stored = indexed.select("id", "vector", size, of(shards).alias("shard"), every(blocks).alias("block"))
    asked = asking.select("id", "vector", size, every(shards).alias("shard"), of(blocks).alias("block"))

    def answer(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(stored) and len(asked):
            stored = stored.iloc[np.lexsort((stored["id"], pd.util.hash_array(stored["id"].to_numpy())))]
            ids, own = stored["id"].to_numpy(), np.stack(stored["vector"].to_numpy())
            unit = own / np.abs(own).max(axis=1, keepdims=True)
            lengths = np.sqrt((unit * unit).sum(axis=1))
            unit_asked = np.stack(asked["vector"].to_numpy())
            unit_asked = unit_asked / np.abs(unit_asked).max(axis=1, keepdims=True)
            asked_lengths = np.sqrt((unit_asked * unit_asked).sum(axis=1))
            index = PermutationIndex(unit / lengths[:, None])
            candidates = index.search(unit_asked / asked_lengths[:, None], share)
            for query, q, length, rows in zip(asked["id"].to_numpy(), unit_asked, asked_lengths, candidates):
                rows = rows[ids[rows] != query]
                score = (unit[rows] * q).sum(axis=1) / (lengths[rows] * length)
                best = np.lexsort((ids[rows], -score))[:k]
                found += zip([int(query)] * len(best), ids[rows[best]].tolist(), score[best].tolist())
        return pd.DataFrame(found, columns=["query_id", "found", "score"]).astype(
            {"query_id": "int64", "found": "int64", "score": "float64"})

    where = ["size", "shard", "block"]
    answers = stored.groupBy(*where).cogroup(asked.groupBy(*where)).applyInPandas(
        answer, "query_id long, found long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "found")
    return (answers.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("found").alias(key), "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one in the folder's ``embeddings`` table."""
    return nearest(read_table(spark, table_path(folder, "embeddings")), F.col("vec_id") % 50 == 0)

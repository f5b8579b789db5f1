"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: how often its documents should appear on average. A document's
number of copies is the Poisson quantile of a uniform number hashed from the document, so a rerun
or a lost task draws the same copies, and no task needs to know about any other document.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from railpulse.llm.rows import per_value
from railpulse.session import materialize
from railpulse.sources.readers import read_table, table_path

SEED = 17
# A table of quantiles is broadcast up to this many numbers (8 MB).
BROADCAST_NUMBERS = 1_000_000


def poisson_steps(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... until it can't be told from 1."""
    if rate <= 0:
        return [1.0]
    k = np.arange(int(rate + 12 * math.sqrt(rate) + 40))
    steps = np.cumsum(np.exp(k * math.log(rate) - rate - np.array([math.lgamma(i + 1) for i in k])))
    return steps[:int(np.searchsorted(steps, 1 - 2**-52)) + 1].tolist()


def uniform(*of: Column, seed: int) -> Column:
    """A number in [0, 1) hashed from ``of``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) * F.lit(2.0**-53)


def tempered_weights(documents: DataFrame, by: str = "source", power: float = 0.5) -> DataFrame:
    """One row per source: ``weight`` is its number of documents to ``power``, so large sources shrink."""
    return documents.groupBy(by).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def mix(documents: DataFrame, weights: DataFrame, by: str = "source", key: str = "doc_id", text: str = "text",
        seed: int = SEED) -> DataFrame:
    """``documents`` repeated so that each source has its share of ``weights``, in random order.

    The result has about as many rows as the input and the same columns. Sources without a positive
    weight vanish; a null source is a source. Rows alike in ``key`` and ``text`` get the same number
    of copies. An empty table stays empty.
    """
    sizes = documents.groupBy(F.col(by).alias("_source")).agg(F.count(F.lit(1)).alias("_documents"))
    wanted = weights.where(F.col("weight") > 0).select(F.col(by).alias("_wanted"), "weight")
    shares = materialize(sizes.join(wanted, F.col("_source").eqNullSafe(F.col("_wanted"))).drop("_wanted"),
                         name="source-sizes")
    total = shares.agg(F.sum("_documents").alias("rows"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(total["weight"] or 1.0) * F.lit(total["rows"] or 0) / F.col("_documents")
    steps = materialize(shares.select("_source", per_value(rate, ArrayType(DoubleType()), lambda: poisson_steps)
                                      .alias("steps")), name="poisson-steps")
    numbers = steps.agg(F.sum(F.size("steps"))).first()[0] or 0
    steps = F.broadcast(steps) if numbers <= BROADCAST_NUMBERS else steps
    # The documents' own columns travel in one struct, so none of their names can clash with those used here.
    rows = documents.select(F.struct("*").alias("row"))
    same = F.xxhash64(F.col("row")[key], F.col("row")[text])
    drawn = (rows.join(steps, F.col("row")[by].eqNullSafe(F.col("_source")))
             .withColumn("drawn", uniform(same, seed=seed))
             .withColumn("copies", F.size(F.filter("steps", lambda step: step <= F.col("drawn")))))
    repeated = drawn.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    placed = repeated.select("row", F.xxhash64(F.lit(seed + 1), same, "copy").alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` table mixed to weights that grow with the root of a source's size."""
    documents = read_table(spark, table_path(folder, "documents"))
    return mix(documents, tempered_weights(documents))

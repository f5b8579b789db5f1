"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (two long columns) but the roots themselves.

    The root is the smallest node of a component. Each round hangs the larger neighbours of every node
    on the smallest one, then the smaller neighbours too; a graph of n nodes needs about log n rounds.
    Rounds are written to shared storage, so a lost executor costs one round at most. So are the smallest
    neighbours: Spark can then split a node with very many neighbours among tasks when it joins them.
    """
    a, b = edges.columns
    now = materialize(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .where("a > b").distinct(), name="edges")
    before = None
    while (state := now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = state
        both = now.union(now.select("b", "a"))
        smallest = materialize(both.groupBy("a").agg(F.min("b").alias("least"))
                               .withColumn("least", F.least("a", "least")), name="smallest")
        larger = materialize(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                             .distinct(), name="edges")
        smallest = materialize(larger.groupBy("a").agg(F.min("b").alias("least")), name="smallest")
        now = materialize(larger.join(smallest, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
            .distinct(), name="edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))

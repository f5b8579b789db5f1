"""Stations of a train's usual route that single journeys left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.journeys import JOURNEY_KEYS
from railpulse.operators.ranking import small_table


def usual_routes(journeys: DataFrame) -> DataFrame:
    """The stop sequence that most journeys of each ``train_no`` run.

    Ties go to the longer sequence, then to the one with the smaller station number where they first differ.
    """
    runs = journeys.groupBy("train_no", "stop_sequence").agg(F.count(F.lit(1)).alias("runs"))
    order = F.struct(-F.col("runs"), -F.size("stop_sequence"), F.col("stop_sequence").alias("usual"))
    return runs.groupBy("train_no").agg(F.min(order)["usual"].alias("usual"))


def cancelled_calls(journeys: DataFrame) -> DataFrame:
    """One row per journey and station of the usual route at which it did not stop.

    ``position`` is the station's 0-based place in the usual route, the last one if it is called at
    twice. A journey ``ended_early`` there if it stops at no later station of the usual route; else it
    ``skipped`` the station.
    """
    usual = small_table(usual_routes(journeys), "usual-routes")
    compared = journeys.join(usual, "train_no").where(F.col("stop_sequence") != F.col("usual"))
    left_out = compared.select(*JOURNEY_KEYS, "stop_sequence", "usual", F.posexplode("usual").alias("position", "ptcar_no")
                               ).where(~F.array_contains("stop_sequence", F.col("ptcar_no")))
    later = F.slice("usual", F.col("position") + 2, F.size("usual"))
    return left_out.where(~F.array_contains(later, F.col("ptcar_no"))).select(
        *JOURNEY_KEYS, "ptcar_no", "position",
        F.when(F.arrays_overlap(later, "stop_sequence"), "skipped").otherwise("ended_early").alias("kind"))

"""Planned transfers between trains and whether delays broke them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.timeparse import year_month
from railpulse.operators.journeys import JOURNEY_KEYS
from railpulse.operators.weather import ntz


def transfer_counts(stops: DataFrame, keys: list[str], transfer_min: int, wait_max: int) -> DataFrame:
    """``connections`` and ``missed`` per station and month between arrivals and departures that agree in ``keys``.

    Arrivals are looked up by station and time slot of ``wait_max`` minutes, so a hub is split by time.
    Trains with the same planned and real times are counted together before the join. What meets in one
    slot is therefore bounded by the number of different times, however many trains there are.
    """
    slot = wait_max * 60
    seconds = lambda c: F.timestamp_diff("SECOND", ntz("2000-01-01 00:00:00"), F.col(c))
    arrivals = stops.where("planned_arr IS NOT NULL AND real_arr IS NOT NULL").groupBy(
        *keys, year_month("planned_arr").alias("month"), seconds("planned_arr").alias("due"), seconds("real_arr").alias("came")
    ).agg(F.count(F.lit(1)).alias("arrivals")).withColumn("slot", F.explode(F.sequence(
        F.floor((F.col("due") + transfer_min * 60) / slot), F.floor((F.col("due") + wait_max * 60) / slot))))
    departures = stops.where("planned_dep IS NOT NULL AND real_dep IS NOT NULL").groupBy(
        *keys, seconds("planned_dep").alias("leaves"), seconds("real_dep").alias("left")
    ).agg(F.count(F.lit(1)).alias("departures")).withColumn("slot", F.floor(F.col("leaves") / slot))
    wait = F.col("leaves") - F.col("due")
    pairs = F.col("arrivals") * F.col("departures")
    return (arrivals.join(departures, [*keys, "slot"]).where(wait.between(transfer_min * 60, wait_max * 60))
            .groupBy("ptcar_no", "month").agg(
                F.sum(pairs).alias("connections"),
                F.sum(F.when(F.col("left") - F.col("came") < transfer_min * 60, pairs).otherwise(0)).alias("missed")))


def missed_transfers(stops: DataFrame, transfer_min: int = 5, wait_max: int = 15) -> DataFrame:
    """Planned transfers between different journeys per station and month, and how many were missed.

    A transfer leads from an arrival to a departure planned ``transfer_min`` to ``wait_max`` minutes
    later. It is missed if fewer than ``transfer_min`` minutes were really left. Pairs within one
    journey, such as its own long stops, are counted apart and taken off.
    """
    every = transfer_counts(stops, ["ptcar_no"], transfer_min, wait_max)
    own = transfer_counts(stops, ["ptcar_no", *JOURNEY_KEYS], transfer_min, wait_max)
    signed = every.unionByName(own.withColumns({c: -F.col(c) for c in ("connections", "missed")}))
    return signed.groupBy("ptcar_no", "month").agg(
        F.sum("connections").alias("connections"), F.sum("missed").alias("missed")
    ).where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections"))

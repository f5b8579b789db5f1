"""Delays that late trains pass on to others at shared stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.journeys import JOURNEY_KEYS
from railpulse.operators.weather import ntz
from railpulse.session import materialize


def late_departures(calls: DataFrame, late_s: int) -> DataFrame:
    """Late departures that can hold others up: at most two per station and second.

    Of departures at the same second the one with the largest ``record_id`` counts. The second one, of
    another journey, is needed when the first belongs to the train that is held up itself.
    """
    late = calls.where(F.col("delay_dep") >= late_s).groupBy("ptcar_no", "left", *JOURNEY_KEYS).agg(
        F.max("record_id").alias("record_id"))
    same_second = Window.partitionBy("ptcar_no", "left").orderBy(F.desc("record_id"))
    return late.withColumn("place", F.row_number().over(same_second)).where("place <= 2").drop("place")


def held_up_calls(calls: DataFrame, late_s: int, window_min: int) -> DataFrame:
    """Calls that lost ``late_s`` seconds or more behind a late train, with that train's departure as ``blocker``.

    Departures are looked up by station and time slot of ``window_min`` minutes. One slot holds two
    departures a second at most, so a hub is split by time and its traffic doesn't multiply.
    """
    slot = window_min * 60
    at = F.floor(F.col("left") / slot)
    lost = calls.withColumn("lost_s", F.col("delay_dep") - F.col("delay_arr")).where(F.col("lost_s") >= late_s)
    lost = lost.select("record_id", "ptcar_no", "left", "lost_s", F.struct(*JOURNEY_KEYS).alias("journey"), at.alias("slot"))
    ahead = late_departures(calls, late_s).select(
        "ptcar_no", F.struct("left", "record_id", F.struct(*JOURNEY_KEYS).alias("journey")).alias("blocker"),
        F.explode(F.array(at, at + 1)).alias("slot"))
    wait = F.col("left") - F.col("blocker.left")
    return (lost.join(ahead, ["ptcar_no", "slot"])
            .where(wait.between(1, slot) & (F.col("journey") != F.col("blocker.journey")))
            .groupBy("record_id", "ptcar_no", "left", "lost_s", "journey").agg(F.max("blocker").alias("blocker")))


def follow_links(links: DataFrame) -> DataFrame:
    """``links`` with ``source_id`` and ``links`` of whole chains; ``onward`` names the next row of a chain.

    Every pass doubles the distance that each row has covered, so a chain of n links takes log2(n)
    passes. Each pass is written, which keeps plans short and survives lost executors.
    """
    links = materialize(links, name="knock-on-links")
    while links.where("onward IS NOT NULL").head(1):
        further = links.select(F.col("record_id").alias("onward"), F.col("onward").alias("beyond"),
                               F.col("source_id").alias("source"), F.col("links").alias("more"))
        links = materialize(links.join(further, "onward", "left").select(
            *[c for c in links.columns if c not in ("source_id", "links", "onward")],
            F.coalesce("source", "source_id").alias("source_id"),
            (F.col("links") + F.coalesce("more", F.lit(0))).alias("links"), F.col("beyond").alias("onward")),
            name="knock-on-links")
    return links.drop("onward")


def knock_on_chains(stops: DataFrame, late_s: int = 60, window_min: int = 10) -> DataFrame:
    """One row per held-up call: who held it up, and where that chain of delays began.

    ``stops`` has one row per record with the journey keys, ``real_dep`` and both delays. A call is held
    up if it lost ``late_s`` seconds or more at a station that another train had left late, up to
    ``window_min`` minutes before. The chain goes on with the last call at which that train was held up
    itself by then. Departures get earlier along a chain, so it always ends.
    """
    calls = stops.where("real_dep IS NOT NULL").select(
        "record_id", "ptcar_no", *JOURNEY_KEYS, "delay_arr", "delay_dep",
        F.timestamp_diff("SECOND", ntz("2000-01-01 00:00:00"), F.col("real_dep")).alias("left"))
    held = materialize(held_up_calls(materialize(calls, name="departures"), late_s, window_min), name="held-up-calls")
    # One row per journey; the list is no longer than the journey.
    own = held.groupBy(F.col("journey").alias("of")).agg(F.collect_list(F.struct("left", "record_id")).alias("held"))
    earlier = F.array_max(F.filter("held", lambda call: call["left"] <= F.col("blocker.left")))
    links = held.join(own, F.col("blocker.journey") == F.col("of"), "left").select(
        "record_id", "ptcar_no", "lost_s", F.col("blocker.record_id").alias("blocker_id"),
        F.col("blocker.record_id").alias("source_id"), F.lit(1).alias("links"), earlier["record_id"].alias("onward"))
    return follow_links(links)

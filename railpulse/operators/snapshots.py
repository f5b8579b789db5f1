"""What was known about running trains at whole hours.

A stop counts as passed once its own time or that of a later stop has come, so the passed stops of a
journey are always its first ones. A snapshot joins an hour with the stops that a train still has ahead.
Everything it says about the train comes from the passed stops and the timetable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions.timeparse import floor_hour, minutes_between
from railpulse.operators.journeys import JOURNEY_KEYS, ORDER_COL, distinct_records, with_stop_times

HOUR = "INTERVAL 1 HOUR"
SNAPSHOT_FEATURES = ["stops_ahead", "last_delay", "mean_delay", "minutes_ahead", "median_delay_here", "hour_of_day"]


def running_journeys(feed: DataFrame) -> DataFrame:
    """One row per journey with its ``calls`` in stop order and when each of them had been passed.

    A stop's time is its real arrival, else its real departure, else the planned ones; stops without any are left out.
    """
    later = Window.partitionBy(*JOURNEY_KEYS).orderBy(ORDER_COL).rowsBetween(0, Window.unboundedFollowing)
    stops = with_stop_times(distinct_records(feed)).withColumn(
        "stop_time", F.coalesce("real_arr", "real_dep", "planned_arr", "planned_dep")).where("stop_time IS NOT NULL")
    call = F.struct(ORDER_COL, "ptcar_no", "planned_arr", "delay_arr", F.min("stop_time").over(later).alias("passed_at"),
                    F.coalesce("planned_arr", "planned_dep").alias("planned"))
    return (stops.select(*JOURNEY_KEYS, call.alias("call")).groupBy(*JOURNEY_KEYS)
            .agg(F.array_sort(F.collect_list("call")).alias("calls")))


def passed_calls(journeys: DataFrame, until: str) -> DataFrame:
    """``journeys`` as they were known at ``until``: only the stops passed by then."""
    return journeys.withColumn("calls", F.filter("calls", lambda c: c["passed_at"] <= F.lit(until).cast("timestamp_ntz"))).where(F.size("calls") > 0)


def hourly_snapshots(journeys: DataFrame, first: str | None = None, last: str | None = None) -> DataFrame:
    """One row per whole hour from ``first`` to ``last`` and stop ahead of each train then under way.

    A train is under way from its first passed stop until its last. ``last_delay_arr`` is the latest
    arrival delay among the passed stops, 0 if none was measured.
    """
    begins, ends = F.get("calls", F.lit(0))["passed_at"], F.try_element_at("calls", F.lit(-1))["passed_at"]
    # Limits that are null are passed over.
    start = F.greatest(floor_hour(begins - F.expr("INTERVAL 1 SECOND")) + F.expr(HOUR), F.lit(first).cast("timestamp_ntz"))
    end = F.least(floor_hour(ends - F.expr("INTERVAL 1 SECOND")), F.lit(last).cast("timestamp_ntz"))
    hours = journeys.withColumns({"_start": start, "_end": end}).where("_start <= _end").withColumn(
        "as_of", F.explode(F.sequence("_start", "_end", F.expr(HOUR))))
    passed = F.filter("calls", lambda c: c["passed_at"] <= F.col("as_of"))
    delays = F.transform(F.filter("passed", lambda c: c["delay_arr"].isNotNull()), lambda c: c["delay_arr"])
    total = F.aggregate("delays", F.lit(0.0), lambda s, d: s + d)
    known = hours.withColumn("passed", passed).withColumn("delays", delays).select(
        *JOURNEY_KEYS, "as_of",
        F.coalesce(F.get("delays", F.size("delays") - 1), F.lit(0)).alias("last_delay_arr"),
        F.coalesce(total / F.nullif(F.size("delays"), F.lit(0)), F.lit(0.0)).alias("mean_delay"),
        F.try_element_at("passed", F.lit(-1))["planned"].alias("planned_last"),
        F.posexplode(F.slice("calls", F.size("passed") + 1, F.size("calls"))).alias("place", "ahead"))
    return known.select(
        *JOURNEY_KEYS, "as_of", f"ahead.{ORDER_COL}", "ahead.ptcar_no", (F.col("place") + 1).alias("stops_ahead"),
        "ahead.planned_arr", "last_delay_arr", F.col("last_delay_arr").cast("double").alias("last_delay"), "mean_delay",
        F.coalesce(minutes_between("planned_last", "ahead.planned"), F.lit(0.0)).alias("minutes_ahead"),
        F.coalesce(F.hour("ahead.planned"), F.lit(0)).alias("hour_of_day"), F.col("ahead.delay_arr").alias("actual"))

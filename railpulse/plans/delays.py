"""Delay and traffic statistics per station, month and relation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.timeparse import clock_seconds, minutes_between, parse_service_date, year_month
from railpulse.operators.delays import on_time_share, precipitation_band, temperature_band
from railpulse.operators.journeys import with_stop_times
from railpulse.operators.weather import DEFAULT_END, DEFAULT_START
from railpulse.plans import common

# Relative accuracy of the approximate percentiles: 1 / accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", year_month(parse_service_date("datdep")))


def station_month_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals and average, exact median and maximum arrival delay per station and service month."""
    rows = _with_month(common.records(spark, data_dir))
    return rows.groupBy("ptcar_no", "month").agg(
        F.count("delay_arr").alias("arrivals"),
        F.avg("delay_arr").alias("avg_delay_arr"),
        F.median("delay_arr").cast("double").alias("median_delay_arr"),
        F.max("delay_arr").alias("max_delay_arr"),
    )


def station_month_punctuality_table(spark: SparkSession, data_dir: str, threshold_s: int = 360) -> DataFrame:
    rows = _with_month(common.records(spark, data_dir))
    return on_time_share(rows, ["ptcar_no", "month"], threshold_s)


def station_month_punctuality(spark: SparkSession, data_dir: str, threshold_s: int = 360) -> DataFrame:
    """Share of arrivals with less than ``threshold_s`` seconds of delay per station and month."""
    return station_month_punctuality_table(spark, data_dir, threshold_s).select(
        "ptcar_no", "month", "arrivals", "on_time", "punctuality"
    )


def compare_reported_punctuality(spark: SparkSession, data_dir: str, threshold_s: int = 360) -> DataFrame:
    """Reported monthly punctuality beside the punctuality computed from the feed."""
    report = common.monthly_punctuality(spark, data_dir)
    computed = station_month_punctuality_table(spark, data_dir, threshold_s).select(
        F.col("ptcar_no").alias("operational_point_id"),
        F.col("month").alias("report_month"),
        F.col("punctuality").alias("computed"),
        "arrivals",
    )
    return report.join(computed, ["operational_point_id", "report_month"], "left").select(
        "operational_point_id",
        "report_month",
        F.col("punctuality").alias("reported"),
        "computed",
        "arrivals",
        (F.col("computed") - F.col("punctuality")).alias("difference"),
    )


def station_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train calls and distinct trains per station and planned hour of day."""
    rows = common.records(spark, data_dir)
    secs = F.coalesce(clock_seconds("planned_time_dep"), clock_seconds("planned_time_arr"))
    return (
        rows.withColumn("hour", F.floor(secs / 3600).cast("int"))
        .where(F.col("hour").isNotNull())
        .groupBy("ptcar_no", "hour")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_distinct("train_no").alias("trains"))
    )


def dwell_time_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned versus real dwell minutes per station, over stops with all four times."""
    rows = with_stop_times(common.records(spark, data_dir))
    complete = rows.where(
        F.col("planned_arr").isNotNull() & F.col("planned_dep").isNotNull()
        & F.col("real_arr").isNotNull() & F.col("real_dep").isNotNull()
    )
    out = complete.groupBy("ptcar_no").agg(
        F.count(F.lit(1)).alias("stops"),
        F.avg(minutes_between("planned_arr", "planned_dep")).alias("avg_planned_dwell"),
        F.avg(minutes_between("real_arr", "real_dep")).alias("avg_real_dwell"),
    )
    return out.withColumn("avg_excess", F.col("avg_real_dwell") - F.col("avg_planned_dwell"))


def delay_percentiles_by_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th arrival-delay percentiles per relation and month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so a dominant relation costs no more memory than a small one;
    every reported value is an actual delay of the group.
    """
    rows = _with_month(common.records(spark, data_dir)).where(
        F.col("delay_arr").isNotNull() & F.col("relation").isNotNull()
    )
    q = F.percentile_approx("delay_arr", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        rows.groupBy("relation", "month")
        .agg(F.count(F.lit(1)).alias("arrivals"), q.alias("_q"))
        .select(
            "relation", "month", "arrivals",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


# Log2 of the HLL sketch size: 4096 slots, about 1.6% relative error, exact in its small-set modes.
HLL_LG_K = 12


def distinct_trains_by_station(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct trains and exact distinct calls per station and month.

    A DataSketches HLL sketch per group keeps at most a few kilobytes and
    merges map-side, so the hub station never needs the set of all its
    trains; for small groups the sketch still holds every value and counts
    exactly. Repeated records are dropped first, so calls are a plain count.
    """
    rows = _with_month(common.records(spark, data_dir))
    return rows.groupBy("ptcar_no", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("train_no", lg_k)).alias("trains_approx"),
    )


def delay_by_weather_band(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Average arrival delay by precipitation and temperature band at the stop's station and hour.

    Stops outside the hours from ``start`` to ``end`` count as stops without weather.
    """
    from railpulse.plans.weather import stops_with_weather

    stops = stops_with_weather(spark, data_dir, start=start, end=end).where(F.col("delay_arr").isNotNull())
    return (
        stops.groupBy(
            precipitation_band("prcp").alias("prcp_band"), temperature_band("temp").alias("temp_band")
        )
        .agg(F.count(F.lit(1)).alias("stops"), F.avg("delay_arr").alias("avg_delay_arr"))
    )


def delay_propagation_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much arrival delay is still there at departure, per station and planned hour of day.

    Only calls with both delays count.  ``carried_share`` is the part of late arrivals' delay that they
    depart with; a train never carries over less than nothing or more than it arrived with.
    """
    secs = F.coalesce(clock_seconds("planned_time_dep"), clock_seconds("planned_time_arr"))
    arrival, departure = F.col("delay_arr"), F.col("delay_dep")
    late = arrival > 0
    carried = F.when(late, F.least(F.greatest(departure, F.lit(0)), arrival))
    return (
        common.records(spark, data_dir)
        .withColumn("hour", F.floor(secs / 3600).cast("int"))
        .where(F.col("hour").isNotNull() & arrival.isNotNull() & departure.isNotNull())
        .groupBy("ptcar_no", "hour")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            F.avg(departure - arrival).alias("avg_change_s"),
            F.count_if(late).alias("late_stops"),
            (F.sum(carried) / F.sum(F.when(late, arrival))).alias("carried_share"),
        )
    )

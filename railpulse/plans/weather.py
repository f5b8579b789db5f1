"""Weather queries: time bounds, site matching, hourly grid, gap filling and stop lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators.journeys import with_stop_times
from railpulse.operators.weather import (
    DEFAULT_END,
    DEFAULT_RADIUS_KM,
    DEFAULT_START,
    arrival_time_bounds,
    attach_weather,
    densify_hourly,
    forward_fill,
    nearest_sites,
)
from railpulse.plans import common
from railpulse.sources.schemas import WEATHER_MEASURES


def weather_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch, the first and last real arrival hour."""
    return arrival_time_bounds(with_stop_times(common.feed(spark, data_dir)))


def nearest_weather_site(spark: SparkSession, data_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Each station with coordinates matched to its nearest site within ``radius_km``."""
    return nearest_sites(
        common.stations_now(spark, data_dir), common.weather_sites(spark, data_dir), radius_km
    )


def densify_hourly_weather(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                           end: str = DEFAULT_END) -> DataFrame:
    """Every site's observations on a complete hourly grid, corrections applied."""
    return densify_hourly(
        common.weather_hourly(spark, data_dir), common.weather_sites(spark, data_dir), start, end
    )


def filled_weather(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                   end: str = DEFAULT_END) -> DataFrame:
    return forward_fill(densify_hourly_weather(spark, data_dir, start, end))


def forward_fill_weather(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                         end: str = DEFAULT_END) -> DataFrame:
    """The hourly grid with precipitation, condition code and gust carried forward, snow zeroed."""
    return filled_weather(spark, data_dir, start, end).select("site_id", "time", *WEATHER_MEASURES)


def stops_with_weather(spark: SparkSession, data_dir: str, stops: DataFrame | None = None,
                       start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    stops = common.sequenced(spark, data_dir) if stops is None else stops
    return attach_weather(
        stops, nearest_weather_site(spark, data_dir), filled_weather(spark, data_dir, start, end)
    )


def join_weather_to_stops(spark: SparkSession, data_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """Filled weather at each stop's station and hour, and at the next station's planned arrival hour."""
    return stops_with_weather(spark, data_dir, start=start, end=end).select(
        "record_id", *WEATHER_MEASURES, *[f"{m}_next" for m in WEATHER_MEASURES]
    )


def weather_coverage_gaps(spark: SparkSession, data_dir: str, radius_km: float = DEFAULT_RADIUS_KM) -> DataFrame:
    """Feed stations that get no weather, with the reason."""
    feed = with_stop_times(common.feed(spark, data_dir))
    bounds = arrival_time_bounds(feed)
    pairs = feed.select("source_file", "ptcar_no").distinct()
    current = common.stations_now(spark, data_dir)
    located = current.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("ptcar_id").alias("ptcar_no"), F.lit(True).alias("_located")
    )
    sites = nearest_sites(current, common.weather_sites(spark, data_dir), radius_km).select(
        F.col("ptcar_id").alias("ptcar_no"), "site_id"
    )
    p = pairs.join(located, "ptcar_no", "left").join(sites, "ptcar_no", "left").join(
        bounds, "source_file", "left"
    )
    obs = common.weather_hourly(spark, data_dir).select(F.col("site_id").alias("_sid"), F.col("time").alias("_t"))
    with_obs = p.where(F.col("site_id").isNotNull()).join(
        obs,
        (F.col("site_id") == F.col("_sid")) & F.col("_t").between(F.col("start_hour"), F.col("end_hour")),
        "left_semi",
    ).select("source_file", "ptcar_no", F.lit(True).alias("_has_obs"))
    reason = (
        F.when(F.col("_located").isNull(), "no_coordinates")
        .when(F.col("site_id").isNull(), "no_site")
        .when(F.col("_has_obs").isNull(), "no_observations")
    )
    return (
        p.join(with_obs, ["source_file", "ptcar_no"], "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("source_file", "ptcar_no", "site_id", "reason")
    )

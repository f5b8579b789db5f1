"""Shared building blocks of the query plans.

Every query takes the folder that holds the tables (``<name>.parquet``) and
builds a plan over them. Only the journey table, which route validation reads
several times, is written on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators.journeys import (
    JOURNEY_KEYS,
    distinct_records,
    journey_table,
    sequence_stops,
    with_planned_legs,
    with_stop_times,
)
from railpulse.operators.routes import journey_validity, route_stats, surviving_journeys
from railpulse.operators.stations import add_station_attributes, current_stations
from railpulse.session import materialize
from railpulse.sources.readers import (
    read_monthly_punctuality,
    read_route_registry,
    read_stations,
    read_stop_feed,
    read_weather_hourly,
    read_weather_sites,
    table_path,
)


# Next-stop columns of the shared sequenced frame; the dimension's names keep ``next_station_name``.
NEXT_STOP = {"next_ptcar_id": "ptcar_no", "next_feed_name": "ptcar_lg_nm_nl"}


def feed(spark: SparkSession, data_dir: str, with_file_order: bool = False) -> DataFrame:
    return read_stop_feed(spark, table_path(data_dir, "stop_events"), with_file_order)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record of the feed."""
    return distinct_records(feed(spark, data_dir))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stations(spark, table_path(data_dir, "stations"))


def stations_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_stations(stations(spark, data_dir))


def weather_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_sites(spark, table_path(data_dir, "weather_sites"))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_weather_hourly(spark, table_path(data_dir, "weather_hourly"))


def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_monthly_punctuality(spark, table_path(data_dir, "monthly_punctuality"))


def route_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_route_registry(spark, table_path(data_dir, "route_registry"))


def sequenced(spark: SparkSession, data_dir: str, legs: bool = True) -> DataFrame:
    """Distinct stop rows with stop numbers, next stop, timestamps and planned legs."""
    seq = with_stop_times(sequence_stops(feed(spark, data_dir), next_cols=NEXT_STOP))
    return with_planned_legs(seq) if legs else seq


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sequenced`` plus station attributes of this and the next stop."""
    return add_station_attributes(sequenced(spark, data_dir), stations_now(spark, data_dir))


def journeys_with_validity(seq_enriched: DataFrame) -> DataFrame:
    return journey_table(seq_enriched, extra_aggs=journey_validity(seq_enriched))


def stored_journeys(seq_enriched: DataFrame) -> DataFrame:
    """The journey table, written once for numbering, route statistics and the join back to the stops."""
    return materialize(journeys_with_validity(seq_enriched), name="journeys")


def valid_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched stop rows of journeys whose route is valid in their batch."""
    seq = enriched(spark, data_dir)
    journeys = stored_journeys(seq)
    keep = surviving_journeys(journeys, route_stats(journeys)).select(*JOURNEY_KEYS)
    return seq.join(keep, JOURNEY_KEYS, "left_semi")

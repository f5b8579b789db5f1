"""Queries over the station dimension and per-station delay statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.timeparse import parse_service_date
from railpulse.operators.delays import attach_next_station_median, station_medians
from railpulse.operators.ranking import broadcast_small
from railpulse.operators.stations import (
    STATION_ATTRIBUTES,
    add_station_attributes as add_station_attributes_op,
    merge_station_updates as merge_station_updates_op,
    station_name_mismatch as station_name_mismatch_op,
    unknown_stations,
)
from railpulse.plans import common
from railpulse.session import materialize


def add_station_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, name and coordinates of each stop's station and of the next stop's station."""
    from railpulse.operators.journeys import sequence_stops

    seq = sequence_stops(common.feed(spark, data_dir), next_cols={"next_ptcar_id": "ptcar_no"})
    out = add_station_attributes_op(seq, common.stations_now(spark, data_dir))
    return out.select(
        "record_id", *STATION_ATTRIBUTES, *[f"next_{c}" for c in STATION_ATTRIBUTES]
    )


def merge_station_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per station, written as the current station table."""
    rows = common.stations(spark, data_dir)
    empty = rows.limit(0).drop("file_order")
    current = merge_station_updates_op(empty, rows)
    return materialize(
        current.select("ptcar_id", "classification_en", "complete_name_in_dutch", "latitude", "longitude"),
        spark, "stations-current",
    )


def unknown_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed station ids without a row in the station dimension."""
    return unknown_stations(common.feed(spark, data_dir), common.stations(spark, data_dir)).select(
        "ptcar_no", "rows", "journeys", "batches"
    )


def station_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations whose feed name differs from the dimension name beyond case and outer spaces."""
    return station_name_mismatch_op(
        common.records(spark, data_dir), common.stations_now(spark, data_dir)
    ).select("ptcar_no", "feed_name", "dimension_name", "rows")


def station_median_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median arrival delay per batch and station over stops of valid routes."""
    return station_medians(common.valid_stops(spark, data_dir)).select(
        "source_file", "ptcar_no", "median_delay_arr"
    )


def median_delay_next_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each surviving stop with the median arrival delay of its next station in the batch."""
    # The surviving stops feed both the medians and the lookup: write the few
    # columns they need once rather than run route validation twice.
    valid = materialize(
        common.valid_stops(spark, data_dir).select("record_id", "source_file", "ptcar_no", "next_ptcar_id", "delay_arr"),
        spark, "valid-stops",
    )
    return attach_next_station_median(valid, station_medians(valid)).select(
        "record_id", "median_delay_next_station"
    )


def add_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported monthly punctuality of each stop's station for its service month."""
    rows = common.records(spark, data_dir)
    report = common.monthly_punctuality(spark, data_dir)
    month = F.try_to_date(F.concat(F.col("report_month"), F.lit("-01")), "yyyy-MM-dd")
    report = broadcast_small(
        report.select(
            F.col("operational_point_id").alias("_op"),
            F.year(month).alias("_y"),
            F.month(month).alias("_m"),
            "punctuality",
            "trains_counted",
        )
    )
    day = parse_service_date("datdep")
    keyed = rows.withColumns({"_sy": F.year(day), "_sm": F.month(day)})
    cond = (
        (keyed["ptcar_no"] == report["_op"])
        & (keyed["_sy"] == report["_y"])
        & (keyed["_sm"] == report["_m"])
    )
    return keyed.join(report, cond, "left").select("record_id", "punctuality", "trains_counted")

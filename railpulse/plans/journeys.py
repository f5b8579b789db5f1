"""Queries over journeys: numbering, stop sequencing, routes, legs and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railpulse.functions.timeparse import (
    clock_minutes,
    parse_service_date,
    weekday_name,
    year_month,
)
from railpulse.operators.encoding import encode_categories
from railpulse.operators.journeys import (
    JOURNEY_KEYS,
    journey_table,
    number_journeys as number_journeys_op,
    route_strings,
    sequence_stops as sequence_stops_op,
    summarize_journeys,
)
from railpulse.plans import common
from railpulse.session import materialize


def number_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-file journey numbers in service-day, then train-number order."""
    seq = sequence_stops_op(common.feed(spark, data_dir), next_cols={})
    journeys = journey_table(seq)
    return number_journeys_op(journeys).select(
        "source_file", "datdep", "train_no", "journey_id", F.col("stops").cast("bigint").alias("stops")
    )


def sequence_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop number, remaining stops and next stop id and name of every distinct record."""
    seq = sequence_stops_op(common.feed(spark, data_dir))
    return seq.select(
        "record_id", "source_file", "datdep", "train_no", "stop_number", "remaining_stops",
        "next_ptcar_id", "next_station_name",
    )


def journey_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each journey's ordered station list and its arrow-joined id and name strings."""
    seq = sequence_stops_op(common.feed(spark, data_dir), next_cols={})
    return route_strings(journey_table(seq, with_names=True)).select(
        "source_file", "datdep", "train_no", "stop_sequence", "route_ids", "route_names"
    )


def stop_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned and real arrival and departure timestamps, plus the next stop's planned arrival."""
    return common.sequenced(spark, data_dir).select(
        "record_id", "planned_arr", "real_arr", "planned_dep", "real_dep", "next_planned_arr"
    )


def planned_leg_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned minutes from each stop's departure to the next stop's arrival."""
    return common.sequenced(spark, data_dir).select("record_id", "planned_leg_min")


def parse_service_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service day as a date with weekday name, day, month and year."""
    d = parse_service_date("datdep")
    return common.records(spark, data_dir).select(
        "record_id",
        d.alias("service_day"),
        weekday_name(d).alias("day_of_week"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    )


def stop_minutes_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes since midnight of the four clock times; seconds dropped."""
    return common.records(spark, data_dir).select(
        "record_id",
        clock_minutes("planned_time_arr").alias("planned_arr_min"),
        clock_minutes("real_time_arr").alias("real_arr_min"),
        clock_minutes("planned_time_dep").alias("planned_dep_min"),
        clock_minutes("real_time_dep").alias("real_dep_min"),
    )


FEED_CATEGORIES = {
    "relation_code": "relation",
    "train_serv_code": "train_serv",
    "relation_direction_code": "relation_direction",
}


def feed_category_codes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Per-file codes of relation, operator and direction, and the stored dictionary table."""
    rows = common.records(spark, data_dir)
    from railpulse.operators.encoding import build_dictionaries

    dictionaries = materialize(
        build_dictionaries(rows, list(FEED_CATEGORIES.values()), ["source_file"]), spark,
        "feed-dictionaries",
    )
    coded, _ = encode_categories(rows, FEED_CATEGORIES, ["source_file"], dictionaries)
    return coded, dictionaries


def encode_feed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    coded, _ = feed_category_codes(spark, data_dir)
    return coded.select("record_id", "source_file", *FEED_CATEGORIES)


def journey_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_journeys(common.sequenced(spark, data_dir, legs=False))


def journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ends, stop count, planned duration, final and worst arrival delay per journey."""
    return journey_summary_table(spark, data_dir)


def top_delayed_journeys(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """The journeys with the largest final arrival delay in each service month."""
    j = journey_summary_table(spark, data_dir).where(F.col("final_delay_arr").isNotNull())
    day = parse_service_date("datdep")
    j = j.withColumns({"month": year_month(day), "_day": day})
    # Per month only rows that can still make the top list survive a map-side
    # filter: each task keeps its own top rows before the exchange.
    w = Window.partitionBy("month").orderBy(
        F.desc("final_delay_arr"), F.asc("_day"), F.asc("train_no"), F.asc("source_file")
    )
    return (
        j.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top_n)
        .select("month", "rank", "source_file", "datdep", "train_no", "final_delay_arr")
    )


def negative_leg_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys with a planned leg that runs backwards in time."""
    seq = common.sequenced(spark, data_dir)
    neg = F.col("planned_leg_min") < 0
    return (
        seq.groupBy(*JOURNEY_KEYS)
        .agg(
            F.min("planned_leg_min").alias("min_leg_min"),
            F.count(F.when(neg, 1)).cast("int").alias("bad_legs"),
            F.min(F.when(neg, F.col("stop_number"))).cast("int").alias("first_bad_stop"),
        )
        .where(F.col("bad_legs") > 0)
    )


def segment_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered station pair, delay gained or lost between departure and next arrival."""
    seq = sequence_stops_op(
        common.feed(spark, data_dir),
        next_cols={"next_ptcar_id": "ptcar_no", "next_delay_arr": "delay_arr"},
    )
    legs = seq.where(F.col("next_ptcar_id").isNotNull() & F.col("delay_dep").isNotNull()
                     & F.col("next_delay_arr").isNotNull())
    gain = F.col("next_delay_arr") - F.col("delay_dep")
    return legs.groupBy(
        F.col("ptcar_no").alias("from_ptcar"), F.col("next_ptcar_id").alias("to_ptcar")
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        F.avg(gain).alias("avg_gain_s"),
        F.max(gain).cast("int").alias("max_gain_s"),
    )


def late_delivered_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys delivered in a file whose month differs from their service month."""
    seq = sequence_stops_op(common.feed(spark, data_dir), next_cols={})
    j = journey_table(seq)
    day = parse_service_date("datdep")
    file_year = F.regexp_extract("source_file", r"([0-9]{4})_([0-9]{2})$", 1).cast("int")
    file_month = F.regexp_extract("source_file", r"([0-9]{4})_([0-9]{2})$", 2).cast("int")
    late = (file_year * 12 + file_month) - (F.year(day) * 12 + F.month(day))
    return (
        j.withColumns({"service_month": year_month(day), "months_late": late.cast("int")})
        .where(F.col("months_late") != 0)
        .select("source_file", "datdep", "train_no", "service_month", "months_late", "stops")
    )

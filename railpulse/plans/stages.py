"""The two feature stages and the sequence datasets built on them.

Stage one turns raw monthly feeds into per-stop journey, route, station,
weather and median features; stage two turns those into the all-numeric
training table.  Order matters: feed category codes and route ids see every
row, while medians and the training dictionaries see only the stops of valid
routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.timeparse import clock_minutes, combine_date_time, minutes_between, weekday_name
from railpulse.operators.delays import attach_next_station_median, station_medians
from railpulse.operators.encoding import build_dictionaries, encode_categories
from railpulse.operators.ranking import broadcast_small, drop_most_others, small_table
from railpulse.operators.journeys import (
    JOURNEY_KEYS,
    STOP_TIMESTAMPS,
    journey_table,
    number_journeys,
    route_strings,
    sequence_stops,
    with_stop_times,
)
from railpulse.operators.routes import journey_validity, route_stats, surviving_journeys, update_route_registry
from railpulse.operators.stations import add_station_attributes, current_stations
from railpulse.operators.training import (
    FRACTIONAL_COLUMNS,
    TRAINING_COLUMNS,
    build_training_rows,
    fill_stop_times as fill_stop_times_op,
)
from railpulse.operators.weather import DEFAULT_END, DEFAULT_START, arrival_time_bounds, attach_weather, densify_hourly, forward_fill, nearest_sites
from railpulse.plans import common
from railpulse.session import materialize, work_path
from railpulse.sources.schemas import WEATHER_MEASURES
from railpulse.sources.readers import read_csv
from railpulse.sources.sinks import write_per_batch

FEED_CATEGORIES = {
    "relation_encoded": "relation",
    "train_serv_encoded": "train_serv",
    "relation_direction_encoded": "relation_direction",
}
STAGE_ONE_STATION = {
    "classification_en": "classification_en",
    "complete_name_in_dutch": "complete_name_in_dutch",
    "latitude": "latitude",
    "longitude": "longitude",
}
RAW_KEPT = [
    "record_id", "source_file", "datdep", "train_no", "relation", "train_serv", "ptcar_id",
    "line_no_dep", "line_no_arr", "real_time_arr", "real_time_dep", "planned_time_arr", "planned_time_dep",
    "delay_arr", "delay_dep", "relation_direction", "ptcar_lg_nm_nl",
    "planned_date_arr", "planned_date_dep", "real_date_arr", "real_date_dep",
]
# Columns of the feed that the first stage reads.
FEED_COLUMNS = ["ptcar_no" if c == "ptcar_id" else c for c in RAW_KEPT]
STAGE_ONE_COLUMNS = (
    RAW_KEPT
    + list(FEED_CATEGORIES)
    + ["day_of_week", "day", "month", "year"]
    + ["journey_id", "stop_number", "remaining_stops", "unique_journey_id"]
    + ["journey_route_encoded", "journey_route", "next_stop_encoded", "next_stop"]
    + ["real_datetime_arr", "real_datetime_dep", "planned_datetime_arr", "planned_datetime_dep",
       "planned_datetime_arr_next"]
    + list(STAGE_ONE_STATION) + [f"next_{c}" for c in STAGE_ONE_STATION]
    + ["planned_time_to_next_stop"]
    + list(WEATHER_MEASURES) + [f"{m}_next" for m in WEATHER_MEASURES]
    + ["median_delay_next_station"]
)


def _journeys_with_validity(feed: DataFrame, stations_now: DataFrame) -> DataFrame:
    """One row per journey with its stop sequence and what decides whether its route is valid."""
    planned = {name: combine_date_time(*STOP_TIMESTAMPS[name]) for name in ("planned_arr", "planned_dep")}
    stops = feed.select(*JOURNEY_KEYS, "record_id", "ptcar_no", *[text.alias(name) for name, text in planned.items()])
    seq = sequence_stops(stops, next_cols={"next_planned_arr": "planned_arr"})
    seq = seq.withColumn("planned_leg_min", minutes_between("planned_dep", "next_planned_arr"))
    located = add_station_attributes(seq, stations_now, next_col=None, attributes={c: c for c in ("latitude", "longitude")})
    return journey_table(located, extra_aggs=journey_validity(located))


def _numbered_survivors(journeys: DataFrame, registry: DataFrame) -> DataFrame:
    """Keys of the journeys whose route is valid, with their number among all journeys of the batch and their route's id.

    Stop sequences meet the tables of routes where they lie; only journey keys are shuffled.
    """
    routes = broadcast_small(registry.select(F.col("route_id").alias("unique_journey_id"), "stop_sequence"))
    valid = surviving_journeys(journeys, small_table(route_stats(journeys), "route-stats"))
    valid = valid.join(routes, "stop_sequence", "left").select(*JOURNEY_KEYS, "unique_journey_id")
    numbers = number_journeys(journeys.select(*JOURNEY_KEYS)).select(*JOURNEY_KEYS, "journey_id")
    return valid.join(numbers, JOURNEY_KEYS)


def stage_one(feed: DataFrame, stations_rows: DataFrame, sites: DataFrame, hourly: DataFrame,
              registry: DataFrame, with_route_strings: bool = True) -> tuple[DataFrame, DataFrame]:
    """First-stage features of every stop of a valid route, and the extended route registry.

    Valid journeys are found from the few columns that decide it. Only then are whole stop rows gathered
    by journey, once, and the stops of valid journeys stored.
    """
    stations_now = current_stations(stations_rows)
    journeys = materialize(_journeys_with_validity(feed, stations_now), name="stage-one-journeys")
    new_registry = materialize(update_route_registry(registry, journeys), name="stage-one-registry")
    keep = materialize(_numbered_survivors(journeys, new_registry), name="stage-one-surviving")

    next_cols = {"next_ptcar_id": "ptcar_no", "next_stop": "ptcar_lg_nm_nl",
                 "_next_pdate": "planned_date_arr", "_next_ptime": "planned_time_arr"}
    rows = drop_most_others(feed.select(*FEED_COLUMNS), keep, JOURNEY_KEYS)
    # Joined where the stops have been gathered, so that only the journeys' side is shuffled for it.
    seq = sequence_stops(rows, next_cols=next_cols).join(keep, JOURNEY_KEYS)
    # Written with no more than the windows add: every other column follows from a row itself or from a
    # small table.
    stops = materialize(seq, name="stage-one-stops")
    next_planned_arr = combine_date_time("_next_pdate", "_next_ptime")
    timed = with_stop_times(stops).withColumn("next_planned_arr", next_planned_arr)
    span = arrival_time_bounds(timed).agg(F.min("start_hour").alias("lo"), F.max("end_hour").alias("hi")).first()
    start, end = (span.lo, span.hi) if span and span.lo is not None else (DEFAULT_START, DEFAULT_END)
    start, end = str(start), str(end)
    filled = forward_fill(densify_hourly(hourly, sites, start, end))
    site_map = nearest_sites(stations_now, sites)
    # Weather and route strings may be too large to broadcast, so they are joined while the stops have few
    # columns. Times are worked out again after that, which costs less than shuffling them.
    valid = attach_weather(timed, site_map, filled).select(
        *stops.columns, *WEATHER_MEASURES, *[f"{m}_next" for m in WEATHER_MEASURES])
    if with_route_strings:
        names = route_strings(journey_table(stops, with_names=True)).select(
            *JOURNEY_KEYS, F.col("route_ids").alias("journey_route_encoded"), F.col("route_names").alias("journey_route"))
        valid = valid.join(names, JOURNEY_KEYS)
    valid = with_stop_times(valid).withColumn("next_planned_arr", next_planned_arr)
    valid = valid.withColumn("planned_leg_min", minutes_between("planned_dep", "next_planned_arr"))
    valid = add_station_attributes(valid, stations_now, attributes=STAGE_ONE_STATION)
    # Codes see every delivered value; repeated records add no new values, so
    # the dictionaries come straight from the feed, without the journey windows.
    dictionaries = small_table(
        build_dictionaries(feed, list(FEED_CATEGORIES.values()), ["source_file"]), "feed-dictionaries"
    )
    valid, _ = encode_categories(valid, FEED_CATEGORIES, ["source_file"], dictionaries)
    valid = attach_next_station_median(valid, station_medians(stops))

    out = valid.select(
        "record_id", "source_file",
        F.col("service_day").alias("datdep"), "train_no", "relation", "train_serv",
        F.col("ptcar_no").alias("ptcar_id"), "line_no_dep", "line_no_arr",
        clock_minutes("real_time_arr").alias("real_time_arr"),
        clock_minutes("real_time_dep").alias("real_time_dep"),
        clock_minutes("planned_time_arr").alias("planned_time_arr"),
        clock_minutes("planned_time_dep").alias("planned_time_dep"),
        "delay_arr", "delay_dep", "relation_direction", "ptcar_lg_nm_nl",
        "planned_date_arr", "planned_date_dep", "real_date_arr", "real_date_dep",
        *FEED_CATEGORIES,
        weekday_name("service_day").alias("day_of_week"),
        F.dayofmonth("service_day").alias("day"),
        F.month("service_day").alias("month"),
        F.year("service_day").alias("year"),
        "journey_id", "stop_number", "remaining_stops", "unique_journey_id",
        *([F.col("journey_route_encoded"), F.col("journey_route")] if with_route_strings
          else [F.lit(None).cast("string").alias("journey_route_encoded"),
                F.lit(None).cast("string").alias("journey_route")]),
        F.col("next_ptcar_id").alias("next_stop_encoded"), "next_stop",
        F.col("real_arr").alias("real_datetime_arr"),
        F.col("real_dep").alias("real_datetime_dep"),
        F.col("planned_arr").alias("planned_datetime_arr"),
        F.col("planned_dep").alias("planned_datetime_dep"),
        F.col("next_planned_arr").alias("planned_datetime_arr_next"),
        *STAGE_ONE_STATION, *[f"next_{c}" for c in STAGE_ONE_STATION],
        F.col("planned_leg_min").alias("planned_time_to_next_stop"),
        *WEATHER_MEASURES, *[f"{m}_next" for m in WEATHER_MEASURES],
        "median_delay_next_station",
    )
    return out, new_registry


def _stage_one_inputs(spark: SparkSession, data_dir: str):
    return (
        common.feed(spark, data_dir), common.stations(spark, data_dir), common.weather_sites(spark, data_dir),
        common.weather_hourly(spark, data_dir), common.route_registry(spark, data_dir),
    )


def stage_one_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    with_route_strings: bool = True) -> DataFrame:
    """Run stage one, write it per batch with the extended registry, and read it back.

    Models read no route strings; without them the strings are null.
    """
    out_dir = out_dir or work_path(spark, "stage-one")
    out, registry = stage_one(*_stage_one_inputs(spark, data_dir), with_route_strings)
    write_per_batch(out, f"{out_dir}/features", sort_cols=["journey_id", "stop_number"])
    registry.write.parquet(f"{out_dir}/route_registry")
    return spark.read.parquet(f"{out_dir}/features").select(*STAGE_ONE_COLUMNS)


def process_raw_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole first stage: raw monthly feeds to per-stop features, written per batch."""
    return stage_one_table(spark, data_dir)


def training_table(spark: SparkSession, data_dir: str, stage1: DataFrame | None = None) -> DataFrame:
    """The 34 training columns with ``source_file`` and ``record_id`` keys."""
    stage1 = stage_one_table(spark, data_dir, with_route_strings=False) if stage1 is None else stage1
    rows, _ = build_training_rows(stage1)
    return rows


def build_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole second stage: the 34-column numeric training table, written per batch as delimited text."""
    out_dir = out_dir or work_path(spark, "training-table")
    rows = training_table(spark, data_dir)
    write_per_batch(rows.drop("record_id"), out_dir, sort_cols=["journey_id", "current_stop_number"], fmt="csv")
    return read_training_csv(spark, out_dir)


def read_training_csv(spark: SparkSession, path: str, as_text: bool = False) -> DataFrame:
    """Read a written training table; ``as_text`` keeps every value as text for checking."""
    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    def kind(c):
        if as_text:
            return StringType()
        return DoubleType() if c in FRACTIONAL_COLUMNS else LongType()

    schema = StructType([StructField(c, kind(c)) for c in TRAINING_COLUMNS] + [StructField("source_file", StringType())])
    df = read_csv(spark, path, schema)
    return df.select("source_file", *TRAINING_COLUMNS)


def encode_training_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch codes of line numbers, station classes and weekday over the surviving stops."""
    valid = common.valid_stops(spark, data_dir).withColumn("day_of_week", weekday_name("service_day"))
    codes = {
        "departure_line_code": "line_no_dep",
        "arrival_line_code": "line_no_arr",
        "classification_code": "classification",
        "next_classification_code": "next_classification",
        "day_of_week_code": "day_of_week",
    }
    coded, _ = encode_categories(valid, codes, ["source_file"])
    return coded.select("record_id", *codes)


def fill_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-filled real arrival and departure hour and minute with filled delays."""
    rows = common.records(spark, data_dir).select(
        "record_id",
        clock_minutes("real_time_arr").alias("real_time_arr"),
        clock_minutes("real_time_dep").alias("real_time_dep"),
        "delay_arr", "delay_dep",
    )
    kept, quarantine = fill_stop_times_op(rows)
    quarantine.select("record_id").write.parquet(work_path(spark, "stop-times-quarantine"))
    return kept.select(
        "record_id", "arrival_hour", "arrival_minute", "departure_hour", "departure_minute",
        "arrival_delay_seconds", "departure_delay_seconds",
    )


def combine_training_months(spark: SparkSession, data_dir: str, source_files: list[str] | None = None) -> DataFrame:
    """Surviving stop rows of the chosen files, each keyed by (file, per-file journey number)."""
    from railpulse.plans.sequences import valid_stops_with_ids

    valid = valid_stops_with_ids(spark, data_dir)
    if source_files:
        valid = valid.where(F.col("source_file").isin(source_files))
    return valid.select("record_id", "source_file", "journey_id", "stop_number")

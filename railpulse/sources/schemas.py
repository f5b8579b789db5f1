"""Declared schemas of the input tables.

Reading under a declared schema keeps types stable across monthly files and
makes a drifted file fail loudly instead of silently changing column types.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Per-stop feed records, column names as the feed writes them (lower-cased).
STOP_EVENT_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("source_file", StringType()),
        StructField("datdep", StringType()),
        StructField("train_no", LongType()),
        StructField("relation", StringType()),
        StructField("train_serv", StringType()),
        StructField("ptcar_no", LongType()),
        StructField("thop1_cod", StringType()),
        StructField("line_no_dep", StringType()),
        StructField("real_time_arr", StringType()),
        StructField("line_no_arr", StringType()),
        StructField("real_time_dep", StringType()),
        StructField("planned_time_arr", StringType()),
        StructField("planned_time_dep", StringType()),
        StructField("delay_arr", IntegerType()),
        StructField("delay_dep", IntegerType()),
        StructField("relation_direction", StringType()),
        StructField("ptcar_lg_nm_nl", StringType()),
        StructField("circ_typ", StringType()),
        StructField("planned_date_arr", StringType()),
        StructField("planned_date_dep", StringType()),
        StructField("real_date_arr", StringType()),
        StructField("real_date_dep", StringType()),
    ]
)

STATION_SCHEMA = StructType(
    [
        StructField("ptcar_id", LongType()),
        StructField("classification_en", StringType()),
        StructField("complete_name_in_dutch", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

WEATHER_SITE_SCHEMA = StructType(
    [
        StructField("site_id", LongType()),
        StructField("site_name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("elevation", DoubleType()),
    ]
)

# Hourly measures in the order the observation table stores them.
WEATHER_MEASURES_ALL = (
    "temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco",
)
# The ten measures kept for stops; sunshine minutes are dropped.
WEATHER_MEASURES = tuple(m for m in WEATHER_MEASURES_ALL if m != "tsun")

WEATHER_HOURLY_SCHEMA = StructType(
    [StructField("site_id", LongType()), StructField("time", TimestampNTZType())]
    + [StructField(m, DoubleType()) for m in WEATHER_MEASURES_ALL]
)

MONTHLY_PUNCTUALITY_SCHEMA = StructType(
    [
        StructField("operational_point_id", LongType()),
        StructField("report_month", StringType()),
        StructField("punctuality", DoubleType()),
        StructField("trains_counted", LongType()),
    ]
)

ROUTE_REGISTRY_SCHEMA = StructType(
    [
        StructField("route_id", LongType()),
        StructField("stop_sequence", ArrayType(LongType())),
        StructField("first_seen_batch", StringType()),
    ]
)

"""The all-numeric training table and its building steps.

First-stage features are coded (per-batch dictionaries over the surviving
stops), renamed to model names, cross-filled and null-filled into 34 numeric
columns.  Rows that cannot be filled are kept aside instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.operators.encoding import encode_categories

# Categories coded per batch over the surviving stops: output -> first-stage column.
TRAINING_CATEGORIES = {
    "departure_line_encoded": "line_no_dep",
    "arrival_line_encoded": "line_no_arr",
    "current_classification_encoded": "classification_en",
    "next_classification_encoded": "next_classification_en",
    "day_of_week_encoded": "day_of_week",
}

# Model name -> first-stage column, for columns copied as they are.
TRAINING_RENAMES = {
    "journey_id": "journey_id",
    "train_number": "train_no",
    "unique_journey_id": "unique_journey_id",
    "current_station_id": "ptcar_id",
    "arrival_delay_seconds": "delay_arr",
    "departure_delay_seconds": "delay_dep",
    "train_service_number": "relation_encoded",
    "relation_direction": "relation_direction_encoded",
    "day_of_month": "day",
    "month": "month",
    "current_stop_number": "stop_number",
    "remaining_stops": "remaining_stops",
    "next_station_id": "next_stop_encoded",
    "current_station_latitude": "latitude",
    "current_station_longitude": "longitude",
    "next_station_latitude": "next_latitude",
    "next_station_longitude": "next_longitude",
    "planned_time_to_next_stop": "planned_time_to_next_stop",
    "temperature": "temp",
    "wind_peak_gust": "wpgt",
    "weather_condition_code": "coco",
    "next_station_temperature": "temp_next",
    "next_station_wind_peak_gust": "wpgt_next",
    "next_station_weather_condition_code": "coco_next",
    "median_delay_next_station": "median_delay_next_station",
}

ID_COLUMNS = ["journey_id", "train_number", "unique_journey_id"]
CLOCK_COLUMNS = ["arrival_hour", "arrival_minute", "departure_hour", "departure_minute"]
TRAINING_COLUMNS = list(TRAINING_RENAMES) + list(TRAINING_CATEGORIES) + CLOCK_COLUMNS
FEATURE_COLUMNS = [c for c in TRAINING_COLUMNS if c not in ID_COLUMNS]
TARGET_COLUMN = "arrival_delay_seconds"

# The nine min-max scaled features: model name -> first-stage name.
SCALED_COLUMNS = {
    "current_station_latitude": "latitude",
    "current_station_longitude": "longitude",
    "next_station_latitude": "next_latitude",
    "next_station_longitude": "next_longitude",
    "temperature": "temp",
    "wind_peak_gust": "wpgt",
    "next_station_temperature": "temp_next",
    "next_station_wind_peak_gust": "wpgt_next",
    "median_delay_next_station": "median_delay_next_station",
}

# Weather condition codes are whole numbers stored as doubles in the observations.
INTEGER_CODES = ("weather_condition_code", "next_station_weather_condition_code")

# Training columns holding fractional values; all others are whole numbers.
FRACTIONAL_COLUMNS = set(SCALED_COLUMNS) | {"planned_time_to_next_stop"}

# Value written into every remaining null; ``None`` leaves nulls in place.
DEFAULT_FILL = -1


def fill_stop_times(df: DataFrame, arrival_col: str = "real_time_arr", departure_col: str = "real_time_dep",
                    fill_value: int | None = DEFAULT_FILL) -> tuple[DataFrame, DataFrame]:
    """Cross-fill real arrival and departure minutes, split hours and minutes, fill delays.

    ``arrival_col``/``departure_col`` hold minutes of day.  A missing arrival
    takes the departure and vice versa; the arrival delay defaults to 0 and
    the departure delay to ``fill_value``.  Rows with both times missing are
    returned separately as a quarantine.
    """
    both_missing = F.col(arrival_col).isNull() & F.col(departure_col).isNull()
    return cross_fill(df.where(~both_missing), arrival_col, departure_col, fill_value), df.where(both_missing)


def cross_fill(df: DataFrame, arrival_col: str = "real_time_arr", departure_col: str = "real_time_dep",
               fill_value: int | None = DEFAULT_FILL) -> DataFrame:
    """The columns of ``fill_stop_times`` for every row; clock columns stay null where both times are missing."""
    arr = F.coalesce(F.col(arrival_col), F.col(departure_col))
    dep = F.coalesce(F.col(departure_col), F.col(arrival_col))
    return df.withColumns({
        "arrival_hour": F.floor(arr / 60).cast("int"),
        "arrival_minute": F.pmod(arr, F.lit(60)).cast("int"),
        "departure_hour": F.floor(dep / 60).cast("int"),
        "departure_minute": F.pmod(dep, F.lit(60)).cast("int"),
        "arrival_delay_seconds": F.coalesce(F.col("delay_arr"), F.lit(0)).cast("int"),
        "departure_delay_seconds": (
            F.coalesce(F.col("delay_dep"), F.lit(fill_value)) if fill_value is not None else F.col("delay_dep")
        ).cast("int"),
    })


def build_training_rows(stage1: DataFrame, scope: list[str] | None = None,
                        fill_value: int | None = DEFAULT_FILL) -> tuple[DataFrame, DataFrame]:
    """First-stage rows to the 34 training columns plus keys; returns (rows, dictionaries).

    Journeys stay whole: a stop without real times keeps its row, with ``fill_value`` in its clock
    columns, so stop numbers have no gaps.  Keys ``source_file`` and ``record_id`` are kept beside the 34 columns.
    """
    scope = scope or ["source_file"]
    coded, dictionaries = encode_categories(stage1, TRAINING_CATEGORIES, scope)
    renamed = coded.select(
        "source_file", "record_id",
        *[F.col(src).alias(dst) for dst, src in TRAINING_RENAMES.items() if dst not in ("arrival_delay_seconds", "departure_delay_seconds")],
        *TRAINING_CATEGORIES,
        "real_time_arr", "real_time_dep", "delay_arr", "delay_dep",
    )
    out = cross_fill(renamed, fill_value=fill_value).select("source_file", "record_id", *TRAINING_COLUMNS).withColumns(
        {c: F.col(c).cast("int") for c in INTEGER_CODES}
    )
    if fill_value is not None:
        numeric = [c for c in TRAINING_COLUMNS]
        out = out.fillna(fill_value, subset=numeric)
    return out, dictionaries

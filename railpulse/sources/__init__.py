"""Readers and writers for the feed, its dimensions and derived tables."""

from railpulse.sources.schemas import (
    MONTHLY_PUNCTUALITY_SCHEMA,
    ROUTE_REGISTRY_SCHEMA,
    STATION_SCHEMA,
    STOP_EVENT_SCHEMA,
    WEATHER_HOURLY_SCHEMA,
    WEATHER_SITE_SCHEMA,
)
from railpulse.sources.readers import (
    read_csv,
    read_csv_directory,
    read_monthly_punctuality,
    read_route_registry,
    read_stations,
    read_stop_feed,
    read_table,
    read_weather_hourly,
    read_weather_sites,
    table_path,
)
from railpulse.sources.sinks import write_csv, write_per_batch

__all__ = [
    "MONTHLY_PUNCTUALITY_SCHEMA",
    "ROUTE_REGISTRY_SCHEMA",
    "STATION_SCHEMA",
    "STOP_EVENT_SCHEMA",
    "WEATHER_HOURLY_SCHEMA",
    "WEATHER_SITE_SCHEMA",
    "read_csv",
    "read_csv_directory",
    "read_monthly_punctuality",
    "read_route_registry",
    "read_stations",
    "read_stop_feed",
    "read_table",
    "read_weather_hourly",
    "read_weather_sites",
    "table_path",
    "write_csv",
    "write_per_batch",
]

"""Column expressions shared by the operators."""

from railpulse.functions.timeparse import (
    clock_minutes,
    clock_seconds,
    combine_date_time,
    floor_hour,
    minutes_between,
    parse_service_date,
    weekday_name,
)
from railpulse.functions.hashing import stable_hash, seeded_uniform
from railpulse.functions.geo import haversine_km, unit_vector_cell

__all__ = [
    "clock_minutes",
    "clock_seconds",
    "combine_date_time",
    "floor_hour",
    "minutes_between",
    "parse_service_date",
    "weekday_name",
    "stable_hash",
    "seeded_uniform",
    "haversine_km",
    "unit_vector_cell",
]

"""Shared column expressions."""

from emporium.functions.columns import (
    EARTH_RADIUS_KM,
    TIMESTAMP_FORMAT,
    as_of_date,
    exact_mean,
    great_circle_km,
    gross,
    instant_wall_clock,
    idle_days,
    month_name,
    parse_timestamp_strict,
    seconds_between,
    sum_as_double,
    valid_timestamp_text,
    wall_clock_instant,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "TIMESTAMP_FORMAT",
    "as_of_date",
    "exact_mean",
    "great_circle_km",
    "gross",
    "instant_wall_clock",
    "idle_days",
    "month_name",
    "parse_timestamp_strict",
    "seconds_between",
    "sum_as_double",
    "valid_timestamp_text",
    "wall_clock_instant",
]

"""Column functions shared by all operators (built-in Spark expressions only)."""

from canalcast.functions.compass import COMPASS_LABELS, compass_label
from canalcast.functions.numeric import (
    exact_decimal,
    forecast_sunshine_hours,
    nan_to_null,
    parse_number,
    round_correctly,
    round_decimal_half_even,
    round_half_even,
    sunshine_hours,
    whole_number_int,
)
from canalcast.functions.text import (
    blank_to_null,
    iso_date_text,
    parse_iso_date,
    trim_space,
    utc_date,
    wall_clock_timestamp,
)

__all__ = [
    "COMPASS_LABELS",
    "blank_to_null",
    "compass_label",
    "exact_decimal",
    "forecast_sunshine_hours",
    "iso_date_text",
    "nan_to_null",
    "parse_iso_date",
    "parse_number",
    "round_correctly",
    "round_decimal_half_even",
    "round_half_even",
    "sunshine_hours",
    "trim_space",
    "utc_date",
    "wall_clock_timestamp",
    "whole_number_int",
]

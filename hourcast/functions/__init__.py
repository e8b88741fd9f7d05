"""Column expressions: text cleaning, parsing and HTML element selection."""

from hourcast.functions.text import (
    blank_to_null,
    capture_stamps,
    contains_name,
    date_key_of,
    digits_only,
    dmy_to_key,
    hour_to_24h,
    is_blank,
    is_key,
    key_to_date,
    key_to_int,
    landing_name,
    length_to_mm,
    normalize_name,
    parse_dmy,
    place_of,
    region_of,
    rounded_midpoint,
    split_wind,
    to_decimal,
    to_number,
)

__all__ = [
    "blank_to_null",
    "capture_stamps",
    "contains_name",
    "date_key_of",
    "digits_only",
    "dmy_to_key",
    "hour_to_24h",
    "is_blank",
    "is_key",
    "key_to_date",
    "key_to_int",
    "landing_name",
    "length_to_mm",
    "normalize_name",
    "parse_dmy",
    "place_of",
    "region_of",
    "rounded_midpoint",
    "split_wind",
    "to_decimal",
    "to_number",
]

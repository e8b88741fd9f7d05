"""Scalar column expressions used by extraction and cleaning.

Every function here takes and returns a ``pyspark.sql.Column`` built only from
built-in Spark SQL functions, so it stays inside whole-stage code generation
and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnLike) -> Column:
    """True for NULL or the empty string; any other text, spaces included, is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: ColumnLike) -> Column:
    """The value, with the empty string turned into NULL."""
    return F.nullif(_col(c), F.lit(""))


def to_number(c: ColumnLike) -> Column:
    """Text read as a double; anything but a decimal number gives NULL (surrounding spaces allowed).

    Words that a cast would take for numbers, such as NaN, Infinity or 5d, are text.
    """
    c = F.trim(_col(c))
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def to_decimal(c: ColumnLike, precision: int = 12, scale: int = 2) -> Column:
    """Text read as an exact decimal; blank or non-numeric text gives NULL."""
    return F.trim(_col(c)).try_cast(f"decimal({precision},{scale})")


def is_key(c: ColumnLike) -> Column:
    """All ASCII digits: the value is already a key and passes lookups unchanged."""
    return _col(c).rlike(r"^[0-9]+\z")


def key_to_int(c: ColumnLike) -> Column:
    """An all-digit value read as an integer key; anything else gives NULL."""
    c = _col(c)
    return F.when(is_key(c), c.try_cast("int"))


def normalize_name(c: ColumnLike) -> Column:
    """Trim surrounding spaces and lower-case; accents are kept."""
    return F.lower(F.trim(_col(c)))


def digits_only(c: ColumnLike) -> Column:
    """All digits of the text joined in order, read as a number ('-3.5°' gives 35); no digit gives NULL."""
    return F.nullif(F.regexp_replace(_col(c), r"[^0-9]", ""), F.lit("")).try_cast("double")


def hour_to_24h(c: ColumnLike) -> Column:
    """'1 PM' gives '13:00', '12 AM' gives '00:00'; any other shape gives NULL (AM/PM in any case)."""
    c = F.trim(_col(c))
    pattern = r"^(?i)([1-9]|1[0-2]) (AM|PM)\z"
    hour = F.regexp_extract(c, pattern, 1).try_cast("int")
    pm = F.upper(F.regexp_extract(c, pattern, 2)) == F.lit("PM")
    hour24 = (hour % 12) + F.when(pm, 12).otherwise(0)
    return F.when(c.rlike(pattern), F.concat(F.lpad(hour24.cast("string"), 2, "0"), F.lit(":00")))


# Rain units understood on forecast pages and their factor to millimetres.
LENGTH_UNITS_TO_MM = {"mm": 1, "cm": 10, "dm": 100, "m": 1000}


def length_to_mm(c: ColumnLike) -> Column:
    """'0.2 cm' gives 2.00 mm: the number before the first space times the unit's factor.

    NULL input (no rain element) gives 0; an unknown unit, a non-number or a length of 12 digits gives NULL.
    """
    c = F.trim(_col(c))
    number = F.split_part(c, F.lit(" "), F.lit(1)).try_cast("decimal(20,6)")
    unit = F.trim(F.regexp_extract(c, r"^\S*\s+(.*)$", 1))
    factor = None
    for name, mult in LENGTH_UNITS_TO_MM.items():
        cond = unit == F.lit(name)
        factor = F.when(cond, F.lit(mult)) if factor is None else factor.when(cond, F.lit(mult))
    converted = (number * factor.cast("decimal(10,0)")).try_cast("decimal(12,2)")
    return F.when(c.isNull(), F.lit(0).cast("decimal(12,2)")).otherwise(converted)


def split_wind(c: ColumnLike) -> tuple[Column, Column]:
    """Wind text 'NNE 12 km/h' as (direction 'NNE', speed 12.0); a missing word gives NULL."""
    parts = F.split(F.trim(_col(c)), " ")
    direction = F.nullif(F.get(parts, 0), F.lit(""))
    speed = to_number(F.get(parts, 1))
    return direction, speed


def region_of(c: ColumnLike) -> Column:
    """The second ', '-separated part of a location (not the last); NULL without ', '."""
    return F.get(F.split(_col(c), ", "), 1)


def place_of(c: ColumnLike) -> Column:
    """The first ', '-separated part of a location."""
    return F.get(F.split(_col(c), ", "), 0)


DMY_PATTERN = r"^([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z"


def dmy_to_key(c: ColumnLike) -> Column:
    """Day-month-year text ('5-1-2024', '05-01-2024') as a yyyymmdd integer, unchecked.

    Whether it is a real day is settled by a lookup against the calendar.
    """
    c = _col(c)
    d = F.regexp_extract(c, DMY_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(c, DMY_PATTERN, 2).try_cast("int")
    y = F.regexp_extract(c, DMY_PATTERN, 3).try_cast("int")
    return F.when(c.rlike(DMY_PATTERN), y * 10000 + m * 100 + d)


def parse_dmy(c: ColumnLike) -> Column:
    """Day-month-year text as a DATE, NULL when impossible."""
    return F.call_function("try_to_date", _col(c), F.lit("d-M-yyyy"))


def contains_name(c: ColumnLike, name: ColumnLike) -> Column:
    """Case-insensitive containment of ``name`` in ``c``."""
    return F.contains(F.lower(_col(c)), F.lower(_col(name)))


def rounded_midpoint(a: ColumnLike, b: ColumnLike) -> Column:
    """Mean of two values rounded to a whole number, halves to even (24.5 gives 24)."""
    return F.bround((_col(a) + _col(b)) / 2, 0)


def date_key_of(c: ColumnLike) -> Column:
    """A DATE as its yyyymmdd integer key."""
    return F.date_format(_col(c), "yyyyMMdd").cast("int")


def key_to_date(c: ColumnLike) -> Column:
    """A yyyymmdd integer key as a DATE (NULL when impossible)."""
    return F.call_function("try_to_date", _col(c).cast("string"), F.lit("yyyyMMdd"))


def capture_stamps(as_of: ColumnLike) -> tuple[Column, Column, Column]:
    """Capture time 'HH:mm:ss', capture date 'dd-MM-yyyy' and next date from a run clock."""
    t = _col(as_of)
    return (
        F.date_format(t, "HH:mm:ss"),
        F.date_format(t, "dd-MM-yyyy"),
        F.date_format(F.date_add(F.to_date(t), 1), "dd-MM-yyyy"),
    )


def landing_name(location: ColumnLike, as_of: ColumnLike) -> Column:
    """Landing file label from location and capture stamp, ':' replaced by '_'."""
    time_s, date_s, _ = capture_stamps(as_of)
    return F.translate(F.concat_ws("_", _col(location), time_s, date_s), ":", "_")

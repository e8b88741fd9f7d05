"""Column expressions on small hand-built rows, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F
from hourcast.functions import text as T


def one_col(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_digits_only(spark):
    assert one_col(spark, ["31°", "-3.5°", "N/A", None, "Feels like 26°"], T.digits_only) == [31.0, 35.0, None, None, 26.0]


def test_hour_to_24h(spark):
    got = one_col(spark, ["12 AM", "1 PM", "13 PM", "12 PM", "9 am", "", None, " 5 PM "], T.hour_to_24h)
    assert got == ["00:00", "13:00", None, "12:00", "09:00", None, None, "17:00"]


def test_length_to_mm(spark):
    got = one_col(spark, ["0.5 mm", "0.2 cm", "1 dm", "1 m", "1 in", None, "x mm"], T.length_to_mm)
    assert got == [Decimal("0.50"), Decimal("2.00"), Decimal("100.00"), Decimal("1000.00"), None, Decimal("0.00"), None]


def test_split_wind(spark):
    df = spark.createDataFrame([("NNE 12 km/h",), ("Calm",), (None,), ("",)], "v string")
    direction, speed = T.split_wind(F.col("v"))
    assert [tuple(r) for r in df.select(direction, speed).collect()] == [("NNE", 12.0), ("Calm", None), (None, None), (None, None)]


def test_region_of(spark):
    assert one_col(spark, ["A, B, C", "A", "A, B"], T.region_of) == ["B", None, "B"]


def test_is_blank_keeps_spaces(spark):
    assert one_col(spark, [None, "", " ", "x"], T.is_blank) == [True, True, False, False]


def test_rounded_midpoint_halves_to_even(spark):
    df = spark.createDataFrame([(24.0, 25.0), (25.0, 26.0), (1.0, None)], "a double, b double")
    assert [r[0] for r in df.select(T.rounded_midpoint("a", "b")).collect()] == [24.0, 26.0, None]


def test_dmy_to_key(spark):
    assert one_col(spark, ["05-01-2024", "5-1-2024", "31-02-2024", "2024-01-05", "123"], T.dmy_to_key) == [
        20240105,
        20240105,
        20240231,
        None,
        None,
    ]

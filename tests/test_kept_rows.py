"""No input row is lost: repeated landing lines, load batches that arrive in parts, odd values."""

import datetime

import pytest
from pyspark.sql import functions as F
from hourcast.functions.text import length_to_mm, to_number
from hourcast.operators import dimensions
from hourcast.sources.storage import new_table_path
from hourcast.streaming import expiry
from tests.conftest import data_dir

LINE = "Quan Mot, Hue;10:00:00;1-3-2024;11:00;1-3-2024;20;21;Sunny;N;5;60;3;10;0;0"


def jobs_of(spark, group, action):
    """What ``action`` returns, and how many jobs it ran."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        result = action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return result, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_a_load_batch_may_arrive_in_parts_and_again(spark):
    store = new_table_path(spark, "expiry")
    facts = spark.range(1, 4).select(
        "id", F.lit(1).alias("province_id"), F.lit(20240301).alias("forecast_date"), F.lit("10:00").alias("forecast_time"),
        F.lit(7).cast("long").alias("batch_id"), F.lit(False).alias("is_expired"),
    )
    for epoch, part in enumerate([facts.where("id = 1"), facts.where("id > 1"), facts.where("id > 1")]):
        expiry.apply_fact_batch(spark, part, store, epoch)
    state = {r.id: r.is_expired for r in expiry.fact_state(spark, store).collect()}
    assert state == {1: True, 2: True, 3: False}


@pytest.mark.parametrize("text, value", [("5", 5.0), (" -.5 ", -0.5), ("1e2", 100.0), ("NaN", None), ("Infinity", None), ("5d", None), ("", None)])
def test_only_decimal_numbers_are_numbers(spark, text, value):
    assert spark.range(1).select(to_number(F.lit(text))).first()[0] == value


@pytest.mark.parametrize("prefer, found", [("lowest", 5), ("longest", 2007)])
def test_containment_lookup_in_a_large_dimension(spark, prefer, found):
    names = spark.range(2000, 14000).select("id", F.concat(F.lit("wind-"), F.col("id").cast("string")).alias("name"))
    dim = names.union(spark.createDataFrame([(5, "IND")], "id long, name string"))
    rows = spark.createDataFrame([("From Wind-2007 today",), ("calm",), ("12",), (None,), ("",)], "w string")
    got = dimensions.lookup_by_substring(rows, "w", dim, ["name"], "wid", prefer=prefer)
    assert {r.w: r.wid for r in got.collect()} == {"From Wind-2007 today": found, "calm": None, "12": 12, None: None, "": None}

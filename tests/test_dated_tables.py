"""Loads and merges change only the forecast dates of their own rows."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from hourcast.plans import pipeline, serve
from hourcast.sources.storage import new_table_path
from hourcast.sources.tables import Tables
from tests.conftest import data_dir

FACTS = "id long, batch_id long, province_id int, forecast_date int, forecast_time string, is_expired boolean"


def files(path):
    """The files of each date, with the time at which they were written."""
    found = {}
    for file in Path(path).rglob("*.parquet"):
        found.setdefault(file.parent.name, set()).add((file.name, file.stat().st_mtime_ns))
    return found


def changed(before, after):
    return {date for date in before.keys() | after.keys() if before.get(date) != after.get(date)}


def test_a_second_refresh_goes_on_from_the_stored_mart(spark):
    store = new_table_path(spark, "store")
    once = serve.refresh_hourly_mart(spark, data_dir("sf0.001"), store).collect()
    dates = files(f"{store}/hour_mart").keys()
    assert sorted(serve.refresh_hourly_mart(spark, data_dir("sf0.001"), store).collect(), key=str) == sorted(once, key=str)
    assert files(f"{store}/hour_mart").keys() == dates


def test_a_second_run_of_the_pipeline_loads_into_the_same_store(spark):
    store = new_table_path(spark, "store")
    first = pipeline.run_pipeline(spark, data_dir("sf0.001"), allow_unhealthy=True, store=store)["facts"].count()
    before = files(f"{store}/forecast_facts")
    second = pipeline.run_pipeline(spark, data_dir("sf0.001"), allow_unhealthy=True, store=store)["facts"]
    added = first - Tables(spark, data_dir("sf0.001"))("forecast_facts").count()
    assert added > 0 and second.count() == first + added
    top = second.agg(F.max("batch_id")).first()[0]
    dates = {f"forecast_date={r[0]}" for r in second.where(F.col("batch_id") >= top - 1).select("forecast_date").distinct().collect()}
    assert changed(before, files(f"{store}/forecast_facts")) == dates

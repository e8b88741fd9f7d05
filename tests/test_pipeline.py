"""The whole refresh keeps the warehouse's laws: one current version per key, marts keyed and published."""

import pytest
from pyspark.sql import functions as F

from hourcast.plans import pipeline
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return pipeline.run_pipeline(spark, data_dir("sf0.01"), allow_unhealthy=True)


def test_one_current_version_per_key(run):
    facts = run["facts"]
    current = facts.filter(~F.col("is_expired") & F.col("province_id").isNotNull())
    dup = current.groupBy("province_id", "forecast_date", "forecast_time").count().filter("count > 1")
    assert dup.count() == 0


def test_new_batch_appended_with_fresh_ids(spark, run):
    old = spark.read.parquet(f"{data_dir('sf0.01')}/forecast_facts.parquet")
    top = old.agg(F.max("id"), F.max("batch_id")).first()
    new = run["facts"].filter(F.col("batch_id") == top[1] + 1)
    n = new.count()
    assert n > 0
    ids = new.agg(F.min("id"), F.max("id")).first()
    assert ids[0] == top[0] + 1 and ids[1] == top[0] + n
    assert run["facts"].count() == old.count() + n


def test_every_staging_row_is_a_fact_or_a_reject(run):
    log = {r.stage: (r.rows_in, r.rows_out, r.rejected) for r in run["log"].collect()}
    staged, rejected = run["staging"].count(), run["rejects"].count()
    batch = run["facts"].agg(F.max("batch_id")).first()[0]
    loaded = run["facts"].filter(F.col("batch_id") == batch).count()
    assert staged == loaded + rejected and run["rejects"].filter("reason IS NULL").count() == 0
    assert log["EXTRACT"][1] == log["TRANSFORM"][0] == staged
    assert log["TRANSFORM"][1] == log["LOAD"][0] and log["LOAD"][1] == loaded
    assert log["TRANSFORM"][2] + log["LOAD"][2] == rejected
    assert log["DATAMART"][0] == run["snapshot"].count()


def test_staging_ids_dense(run):
    st = run["staging"]
    agg = st.agg(F.min("id"), F.max("id"), F.count("*"), F.countDistinct("id")).first()
    assert agg[0] == 1 and agg[1] == agg[2] == agg[3]


def test_marts_keyed_and_published(run):
    for name, key in (("hour_mart", ["province", "forecast_date", "forecast_time"]), ("day_mart", ["province", "forecast_date"])):
        mart = run[name]
        assert mart.groupBy(*key).count().filter("count > 1").count() == 0
        assert mart.filter(~F.col("is_available")).count() == 0

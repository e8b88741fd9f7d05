"""Sketch-based reports stay within their stated error of the exact values."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from hourcast.plans import insights
from tests.conftest import data_dir


def test_approx_distinct_forecast_keys(spark):
    folder = data_dir("sf0.1")
    got = {r.province_id: (r.keys, r.facts) for r in insights.approx_distinct_forecast_keys(spark, folder).collect()}
    facts = spark.read.parquet(f"{folder}/forecast_facts.parquet").filter(F.col("province_id").isNotNull())
    exact = facts.groupBy("province_id").agg(
        F.count_distinct("forecast_date", "forecast_time").alias("k"), F.count(F.lit(1)).alias("n")
    ).collect()
    assert len(got) == len(exact)
    errors = []
    for r in exact:
        keys, n = got[r.province_id]
        assert n == r.n
        errors.append(abs(keys - r.k) / max(r.k, 1))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_temperature_quantiles(spark):
    folder = data_dir("sf0.01")
    got = {r.province_id: r for r in insights.approx_temperature_quantiles(spark, folder).collect()}
    facts = spark.read.parquet(f"{folder}/forecast_facts.parquet")
    key = ["province_id", "forecast_date", "forecast_time"]
    latest = (
        facts.filter(F.col("province_id").isNotNull() & F.col("forecast_date").isNotNull() & F.col("forecast_time").isNotNull())
        .withColumn("r", F.row_number().over(Window.partitionBy(*key).orderBy(F.col("id").desc())))
        .filter("r = 1 AND temperature IS NOT NULL")
    )
    values = {}
    for r in latest.select("province_id", "temperature").collect():
        values.setdefault(r.province_id, []).append(r.temperature)
    assert set(values) == set(got)
    for pid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[pid].n == n
        for q, est in ((0.25, got[pid].q25), (0.5, got[pid].q50), (0.75, got[pid].q75)):
            lo = sum(v < est for v in vs)
            hi = sum(v <= est for v in vs)
            target = q * n
            # Some rank the estimate can take lies within 1% of n of the exact rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1

"""Operators on small hand-built tables, following the worked cases of the design notes."""

import pytest
from pyspark.sql import functions as F

from hourcast.operators import dimensions as D
from hourcast.operators import versioning as V
from hourcast.operators.sequence import assign_sequence

# One series; None is blank; id 9 was removed by an earlier filter.
GAP_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 12]
GAP_INPUT = [None, 24, None, 25, None, None, 28, None, 30, None, None]


@pytest.fixture
def series(spark):
    rows = [(i, "s", None if v is None else float(v)) for i, v in zip(GAP_IDS, GAP_INPUT)]
    return spark.createDataFrame(rows, "id long, series string, t double")


def values(df, col="t"):
    return [r[col] for r in df.orderBy("id").collect()]


def test_lookup_exact_takes_the_text_of_an_id(spark):
    dim = spark.createDataFrame([(1, "Mưa", "Rain"), (2, None, "12"), (12, None, "Fog")], "id int, name_vi string, name_en string")
    texts = ["rain", "MƯA", "1", "12", "012", "3", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, d string")
    got = [r["did"] for r in D.lookup_exact(df, "d", dim, ["name_vi", "name_en"], "did").orderBy("id").collect()]
    assert got == [1, 1, 1, 2, None, None, None, None]  # a name comes before the text of an id


def test_lookup_by_alias(spark):
    dim = spark.createDataFrame([(1, "Hà Nội", "Hanoi")], "id int, name_vi string, name_en string")
    df = spark.createDataFrame([(1, " HANOI "), (2, "hà nội"), (3, "Atlantis"), (4, None)], "id long, p string")
    got = [r["pid"] for r in D.lookup_by_alias(df, "p", dim, ["name_vi", "name_en"], "pid").orderBy("id").collect()]
    assert got == [1, 1, None, None]


def test_grow_dimension(spark):
    dim = spark.createDataFrame([(1, "Nhiều mây", "Cloudy")], "id int, name_vi string, name_en string")
    df = spark.createDataFrame([("Cloudy",), ("Hail",), ("hail",), ("1",), (None,), ("",)], "d string")
    grown = D.grow_dimension(df, "d", dim).orderBy("id").collect()
    assert [(r.id, r.name_vi, r.name_en) for r in grown] == [(1, "Nhiều mây", "Cloudy"), (2, None, ""), (3, None, "Hail")]
    again = D.grow_dimension(df, "d", D.grow_dimension(df, "d", dim))
    assert again.count() == 3


def test_lookup_by_substring(spark):
    dim = spark.createDataFrame([(1, "Bắc", "N"), (2, "Đông Bắc", "NE"), (3, "Bắc Đông Bắc", "NNE")], "id int, name_vi string, name_en string")
    df = spark.createDataFrame([(1, "NNE"), (2, "7"), (3, "Calm"), (4, ""), (5, None)], "id long, w string")
    lowest = D.lookup_by_substring(df, "w", dim, ["name_en", "name_vi"], "wid")
    longest = D.lookup_by_substring(df, "w", dim, ["name_en", "name_vi"], "wid", prefer="longest")
    assert [r.wid for r in lowest.orderBy("id").collect()] == [1, 7, None, None, None]
    assert [r.wid for r in longest.orderBy("id").collect()] == [3, 7, None, None, None]


def test_expire_superseded(spark):
    rows = [(1, 1, 20240101, "01:00", False), (5, 1, 20240101, "01:00", False), (9, 1, 20240101, "01:00", False),
            (2, None, 20240101, "01:00", False), (3, None, 20240101, "01:00", False), (4, 2, 20240101, "01:00", True)]
    df = spark.createDataFrame(rows, "id long, province_id int, forecast_date int, forecast_time string, is_expired boolean")
    got = {r.id: r.is_expired for r in V.expire_superseded(df).collect()}
    assert got == {1: True, 5: True, 9: False, 2: False, 3: False, 4: True}
    assert {r.id: r.is_expired for r in V.expire_superseded(V.expire_superseded(df)).collect()} == got


def test_replay_equals_single_pass(spark):
    rows = [(1, 1, 1, 20240101, "01:00"), (2, 1, 1, 20240101, "02:00"), (3, 2, 1, 20240101, "01:00"),
            (4, 3, 1, 20240101, "02:00"), (5, 3, None, 20240101, "02:00")]
    df = spark.createDataFrame(rows, "id long, batch_id long, province_id int, forecast_date int, forecast_time string")
    history = V.expiry_batches(df)
    after2 = {r.id: r.is_expired for r in V.state_after_batch(history, 2).collect()}
    assert after2 == {1: True, 2: False, 3: False}
    after3 = {r.id: r.is_expired for r in V.state_after_batch(history, 3).collect()}
    assert after3 == {1: True, 2: True, 3: False, 4: False, 5: False}


def test_assign_sequence_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("k")).repartition(5)
    got = assign_sequence(df, ["k"]).orderBy("k").collect()
    assert [r.id for r in got] == list(range(1, 1001))


def test_update_where_and_by_keys(spark):
    from hourcast.operators.control import filter_sources, update_by_keys, update_where

    cfg = spark.createDataFrame(
        [(1, True, "PREPARED"), (2, False, "prepared "), (3, True, None)], "id long, flag boolean, status string"
    )
    moved = update_where(cfg, F.col("flag") & (F.col("status") == "PREPARED"), {"status": "CRAWLING"})
    assert {r.id: r.status for r in moved.collect()} == {1: "CRAWLING", 2: "prepared ", 3: None}
    keys = spark.createDataFrame([(2,), (2,)], "id long")
    flagged = update_by_keys(cfg, keys, ["id"], {"flag": True})
    assert {r.id: r.flag for r in flagged.collect()} == {1: True, 2: True, 3: True}
    assert [r.id for r in filter_sources(cfg, enabled=False, status="PREPARED").collect()] == [2]

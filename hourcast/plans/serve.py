"""Serving jobs: the denormalised snapshot and the hourly and daily marts merged from it.

The snapshot holds at most ``SNAPSHOT_ROWS`` rows by construction (a top-k),
so merges that read it broadcast it and stream the mart; merges over the full
history shuffle both sides on the mart key instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.operators import versioning as V
from hourcast.operators.marts import (
    DAILY_MEANS,
    DAY_KEY,
    DAY_MART_COLUMNS,
    HOUR_KEY,
    HOUR_MART_COLUMNS,
    daily_rollup,
    global_mode_row,
    merge_days,
    merge_hours,
    publish,
    snapshot_to_day_rows,
    snapshot_to_hour_rows,
    unpublished,
    upsert,
)
from hourcast.operators.snapshot import SNAPSHOT_ROWS, build_snapshot, denormalize
from hourcast.sources.dated_tables import merge_on_dates
from hourcast.sources.storage import new_table_path, write_table
from hourcast.sources.tables import BUSINESS_KEY, Tables

FACT_READ = [
    "id",
    "province_id",
    "date_record",
    "time_record",
    "forecast_date",
    "forecast_time",
    "description_id",
    "wind_direction_id",
    "temperature",
    "feel_like",
    "wind_speed",
    "humidity",
    "uv_index",
    "cloud_cover",
    "precipitation",
    "accumulation",
    "is_expired",
]


def _dims(t: Tables):
    return (
        t.dim("provinces", "id", "name_vi"),
        t.dim("calendar", "date_key", "full_date"),
        t.dim("weather_kinds", "id", "name_vi"),
        t.dim("compass_points", "id", "name_vi"),
    )


def snapshot_of(spark: SparkSession, data_dir: str, n: int | None = SNAPSHOT_ROWS) -> DataFrame:
    """Newest ``n`` current facts with names and dates (all of them when ``n`` is None)."""
    t = Tables(spark, data_dir)
    return build_snapshot(t("forecast_facts", *FACT_READ), *_dims(t), n=n)


def build_forecast_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the snapshot table: the newest 3,024 current facts, denormalised, written and read back."""
    snap = snapshot_of(spark, data_dir)
    return write_table(snap.coalesce(1), "forecast_snapshot")


SNAPSHOT_CTE = """
snap AS (
  SELECT f.id, p.name_vi AS province_name, cr.full_date AS date_record, f.time_record, f.forecast_time,
         cf.full_date AS forecast_date, w.name_vi AS description_name, c.name_vi AS wind_direction_name,
         f.temperature, f.feel_like, f.wind_speed, f.humidity, f.uv_index, f.cloud_cover, f.precipitation,
         f.accumulation
  FROM forecast_facts f
  JOIN provinces p ON f.province_id = p.id
  JOIN calendar cr ON f.date_record = cr.date_key
  JOIN calendar cf ON f.forecast_date = cf.date_key
  JOIN weather_kinds w ON f.description_id = w.id
  JOIN compass_points c ON f.wind_direction_id = c.id
  WHERE NOT f.is_expired
  ORDER BY f.id DESC
  LIMIT 3024
)"""

BUILD_FORECAST_SNAPSHOT_SQL = f"WITH {SNAPSHOT_CTE} SELECT * FROM snap"


def newest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the newest 3,024 current facts that match every dimension."""
    t = Tables(spark, data_dir)
    current = V.current_rows(t("forecast_facts", *FACT_READ))
    named = denormalize(current, *_dims(t))
    return (
        named.orderBy(F.col("id").desc())
        .limit(SNAPSHOT_ROWS)
        .select("id", "province_id", F.col("forecast_date_key").alias("forecast_date"), "forecast_time")
    )


NEWEST_SNAPSHOT_ROWS_SQL = """
SELECT f.id, f.province_id, f.forecast_date, f.forecast_time
FROM forecast_facts f
JOIN provinces p ON f.province_id = p.id
JOIN calendar cr ON f.date_record = cr.date_key
JOIN calendar cf ON f.forecast_date = cf.date_key
JOIN weather_kinds w ON f.description_id = w.id
JOIN compass_points c ON f.wind_direction_id = c.id
WHERE NOT f.is_expired
ORDER BY f.id DESC
LIMIT 3024
"""


def denormalize_current_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current fact with its names and dates, without the snapshot's row cap."""
    snap = snapshot_of(spark, data_dir, n=None)
    return snap.select(
        "id", "province_name", "date_record", "forecast_date", "forecast_time", "description_name",
        "wind_direction_name", "temperature",
    )


DENORMALIZE_CURRENT_FACTS_SQL = """
SELECT f.id, p.name_vi AS province_name, cr.full_date AS date_record, cf.full_date AS forecast_date,
       f.forecast_time, w.name_vi AS description_name, c.name_vi AS wind_direction_name, f.temperature
FROM forecast_facts f
JOIN provinces p ON f.province_id = p.id
JOIN calendar cr ON f.date_record = cr.date_key
JOIN calendar cf ON f.forecast_date = cf.date_key
JOIN weather_kinds w ON f.description_id = w.id
JOIN compass_points c ON f.wind_direction_id = c.id
WHERE NOT f.is_expired
"""


def most_common_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot's most frequent description, the one stamped on every daily mart row."""
    return global_mode_row(snapshot_of(spark, data_dir), "description_name").withColumnRenamed(
        "description_name", "description"
    )


MOST_COMMON_DESCRIPTION_SQL = f"""
WITH {SNAPSHOT_CTE}, c AS (
  SELECT description_name AS description, count(*) AS n FROM snap
  WHERE description_name IS NOT NULL GROUP BY description_name
  ORDER BY n DESC, description LIMIT 1
)
SELECT c.description, coalesce(c.n, 0) AS n FROM (SELECT 1 AS k) one LEFT JOIN c ON true
"""


def refresh_hourly_mart(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the snapshot into the hourly mart and publish every row.

    The mart is kept by forecast date in the folder ``store``; a mart that is there already is refreshed on the snapshot's
    dates only, and those that still hold an unpublished row.  Otherwise, and by default, a new one grows out of ``data_dir``.
    """
    mart = Tables(spark, data_dir)("hour_mart", *HOUR_MART_COLUMNS)
    path = f"{store}/hour_mart" if store else new_table_path(spark, "hour_mart")
    # The snapshot is a bounded top-k; it is cached because its dates are needed before it is merged.
    hours = snapshot_to_hour_rows(snapshot_of(spark, data_dir).cache())
    return merge_on_dates(mart, path, hours, merge_hours, also=unpublished())


HOUR_SOURCE_CTE = """
src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY province_name, forecast_date, forecast_time ORDER BY id DESC) AS rn
    FROM snap
  ) WHERE rn = 1
)"""

REFRESH_HOURLY_MART_SQL = f"""
WITH {SNAPSHOT_CTE}, {HOUR_SOURCE_CTE}
SELECT coalesce(s.province_name, m.province) AS province,
       CASE WHEN s.id IS NOT NULL THEN s.time_record ELSE m.time_record END AS time_record,
       CASE WHEN s.id IS NOT NULL THEN s.date_record ELSE m.date_record END AS date_record,
       coalesce(s.forecast_time, m.forecast_time) AS forecast_time,
       coalesce(s.forecast_date, m.forecast_date) AS forecast_date,
       CASE WHEN s.id IS NOT NULL THEN s.description_name ELSE m.description END AS description,
       CASE WHEN s.id IS NOT NULL THEN s.wind_direction_name ELSE m.wind_direction END AS wind_direction,
       CASE WHEN s.id IS NOT NULL THEN s.temperature ELSE m.temperature END AS temperature,
       CASE WHEN s.id IS NOT NULL THEN s.feel_like ELSE m.feel_like END AS feel_like,
       CASE WHEN s.id IS NOT NULL THEN s.wind_speed ELSE m.wind_speed END AS wind_speed,
       CASE WHEN s.id IS NOT NULL THEN s.humidity ELSE m.humidity END AS humidity,
       CASE WHEN s.id IS NOT NULL THEN s.uv_index ELSE m.uv_index END AS uv_index,
       CASE WHEN s.id IS NOT NULL THEN s.cloud_cover ELSE m.cloud_cover END AS cloud_cover,
       CASE WHEN s.id IS NOT NULL THEN s.precipitation ELSE m.precipitation END AS precipitation,
       CASE WHEN s.id IS NOT NULL THEN s.accumulation ELSE m.accumulation END AS accumulation,
       true AS is_available
FROM hour_mart m
FULL OUTER JOIN src s
  ON m.province = s.province_name AND m.forecast_date = s.forecast_date AND m.forecast_time = s.forecast_time
"""


def refresh_daily_mart(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Roll the snapshot up to province days, merge them into the daily mart and publish every row (see refresh_hourly_mart)."""
    mart = Tables(spark, data_dir)("day_mart", *DAY_MART_COLUMNS)
    path = f"{store}/day_mart" if store else new_table_path(spark, "day_mart")
    # The roll-up and the description that it stamps both read the snapshot.
    days = snapshot_to_day_rows(snapshot_of(spark, data_dir).cache())
    return merge_on_dates(mart, path, days, merge_days, also=unpublished())


REFRESH_DAILY_MART_SQL = f"""
WITH {SNAPSHOT_CTE}, mc AS (
  SELECT description_name AS d FROM snap WHERE description_name IS NOT NULL
  GROUP BY description_name ORDER BY count(*) DESC, d LIMIT 1
), roll AS (
  SELECT province_name AS province,
         first(date_record ORDER BY id DESC) AS date_record,
         first(time_record ORDER BY id DESC) AS time_record,
         forecast_date,
         (SELECT d FROM mc) AS description,
         avg(temperature) AS temperature, avg(feel_like) AS feel_like, avg(humidity) AS humidity,
         avg(cloud_cover) AS cloud_cover, avg(precipitation) AS precipitation,
         CAST(sum(accumulation) AS DECIMAL(12,2)) AS accumulation, true AS is_available
  FROM snap GROUP BY province_name, forecast_date
)
SELECT * FROM roll
UNION ALL
SELECT m.province, m.date_record, m.time_record, m.forecast_date, m.description, m.temperature, m.feel_like,
       m.humidity, m.cloud_cover, m.precipitation, m.accumulation, true AS is_available
FROM day_mart m
WHERE NOT EXISTS (SELECT 1 FROM roll r WHERE r.province = m.province AND r.forecast_date = m.forecast_date)
"""

UPSERT_ALL_COLUMNS = [
    "province",
    "forecast_date",
    "forecast_time",
    "date_record",
    "time_record",
    "description",
    "wind_direction",
    "temperature",
    "precipitation",
    "accumulation",
    "is_available",
]


def upsert_hourly_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every current hour of the full history into the hourly mart, all columns updated.

    The source is unbounded, so both sides shuffle on the mart key in one
    full outer join.
    """
    t = Tables(spark, data_dir)
    mart = t("hour_mart", *HOUR_MART_COLUMNS)
    source = snapshot_to_hour_rows(snapshot_of(spark, data_dir, n=None))
    merged = publish(upsert(mart, source, HOUR_KEY))
    written = write_table(merged.select(*HOUR_MART_COLUMNS), "hour_mart")
    return written.select(*UPSERT_ALL_COLUMNS)


UPSERT_HOURLY_ALL_COLUMNS_SQL = """
WITH snap AS (
  SELECT f.id, p.name_vi AS province_name, cr.full_date AS date_record, f.time_record, f.forecast_time,
         cf.full_date AS forecast_date, w.name_vi AS description_name, c.name_vi AS wind_direction_name,
         f.temperature, f.precipitation, f.accumulation
  FROM forecast_facts f
  JOIN provinces p ON f.province_id = p.id
  JOIN calendar cr ON f.date_record = cr.date_key
  JOIN calendar cf ON f.forecast_date = cf.date_key
  JOIN weather_kinds w ON f.description_id = w.id
  JOIN compass_points c ON f.wind_direction_id = c.id
  WHERE NOT f.is_expired
), src AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY province_name, forecast_date, forecast_time ORDER BY id DESC) AS rn
    FROM snap
  ) WHERE rn = 1
)
SELECT coalesce(s.province_name, m.province) AS province,
       coalesce(s.forecast_date, m.forecast_date) AS forecast_date,
       coalesce(s.forecast_time, m.forecast_time) AS forecast_time,
       CASE WHEN s.id IS NOT NULL THEN s.date_record ELSE m.date_record END AS date_record,
       CASE WHEN s.id IS NOT NULL THEN s.time_record ELSE m.time_record END AS time_record,
       CASE WHEN s.id IS NOT NULL THEN s.description_name ELSE m.description END AS description,
       CASE WHEN s.id IS NOT NULL THEN s.wind_direction_name ELSE m.wind_direction END AS wind_direction,
       CASE WHEN s.id IS NOT NULL THEN s.temperature ELSE m.temperature END AS temperature,
       CASE WHEN s.id IS NOT NULL THEN s.precipitation ELSE m.precipitation END AS precipitation,
       CASE WHEN s.id IS NOT NULL THEN s.accumulation ELSE m.accumulation END AS accumulation,
       true AS is_available
FROM hour_mart m
FULL OUTER JOIN src s
  ON m.province = s.province_name AND m.forecast_date = s.forecast_date AND m.forecast_time = s.forecast_time
"""

BACKFILL_COLUMNS = [
    "province",
    "forecast_date",
    "date_record",
    "time_record",
    "description",
    "temperature",
    "feel_like",
    "humidity",
    "cloud_cover",
    "precipitation",
    "accumulation",
    "is_available",
]


def backfill_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every province day of the daily mart from all current facts.

    Current facts are the newest version of each complete key; days are
    rolled up per Vietnamese province name and merged into the mart.  Stored
    descriptions are kept; days new to the mart get none.
    """
    t = Tables(spark, data_dir)
    latest = V.latest_per_key(
        t("forecast_facts", "id", "date_record", "time_record", *BUSINESS_KEY, *DAILY_MEANS, "accumulation")
    )
    provinces = t.dim("provinces", "id", "name_vi").withColumnRenamed("id", "_p_id")
    cal = t.dim("calendar", "date_key", "full_date")
    cr = cal.select(F.col("date_key").alias("_cr"), F.col("full_date").alias("_date_record"))
    cf = cal.select(F.col("date_key").alias("_cf"), F.col("full_date").alias("_forecast_date"))
    named = (
        latest.join(provinces, F.col("province_id") == F.col("_p_id"))
        .join(cr, F.col("date_record") == F.col("_cr"))
        .join(cf, F.col("forecast_date") == F.col("_cf"))
        .select(
            "id", F.col("name_vi").alias("province"), F.col("_forecast_date").alias("forecast_date"),
            F.col("_date_record").alias("date_record"), "time_record", *DAILY_MEANS, "accumulation",
        )
    )
    days = daily_rollup(named, DAY_KEY).select(
        *DAY_KEY, "date_record", "time_record", *DAILY_MEANS,
        F.col("accumulation").cast("decimal(12,2)").alias("accumulation"),
    )
    mart = t("day_mart", *DAY_MART_COLUMNS)
    update_cols = ["date_record", "time_record", *DAILY_MEANS, "accumulation"]
    merged = publish(upsert(mart, days, DAY_KEY, update_cols))
    written = write_table(merged.select(*DAY_MART_COLUMNS), "day_mart")
    return written.select(*BACKFILL_COLUMNS)


BACKFILL_DAILY_MART_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY province_id, forecast_date, forecast_time ORDER BY id DESC) AS rn
    FROM forecast_facts f
    WHERE province_id IS NOT NULL AND forecast_date IS NOT NULL AND forecast_time IS NOT NULL
  ) WHERE rn = 1
), named AS (
  SELECT l.id, p.name_vi AS province, cf.full_date AS forecast_date, cr.full_date AS date_record, l.time_record,
         l.temperature, l.feel_like, l.humidity, l.cloud_cover, l.precipitation, l.accumulation
  FROM latest l JOIN provinces p ON l.province_id = p.id
  JOIN calendar cr ON l.date_record = cr.date_key JOIN calendar cf ON l.forecast_date = cf.date_key
), days AS (
  SELECT province, forecast_date, first(date_record ORDER BY id DESC) AS date_record,
         first(time_record ORDER BY id DESC) AS time_record,
         avg(temperature) AS temperature, avg(feel_like) AS feel_like, avg(humidity) AS humidity,
         avg(cloud_cover) AS cloud_cover, avg(precipitation) AS precipitation,
         CAST(sum(accumulation) AS DECIMAL(12,2)) AS accumulation
  FROM named GROUP BY province, forecast_date
)
SELECT coalesce(d.province, m.province) AS province, coalesce(d.forecast_date, m.forecast_date) AS forecast_date,
       CASE WHEN d.province IS NOT NULL THEN d.date_record ELSE m.date_record END AS date_record,
       CASE WHEN d.province IS NOT NULL THEN d.time_record ELSE m.time_record END AS time_record,
       m.description,
       CASE WHEN d.province IS NOT NULL THEN d.temperature ELSE m.temperature END AS temperature,
       CASE WHEN d.province IS NOT NULL THEN d.feel_like ELSE m.feel_like END AS feel_like,
       CASE WHEN d.province IS NOT NULL THEN d.humidity ELSE m.humidity END AS humidity,
       CASE WHEN d.province IS NOT NULL THEN d.cloud_cover ELSE m.cloud_cover END AS cloud_cover,
       CASE WHEN d.province IS NOT NULL THEN d.precipitation ELSE m.precipitation END AS precipitation,
       CASE WHEN d.province IS NOT NULL THEN d.accumulation ELSE m.accumulation END AS accumulation,
       true AS is_available
FROM day_mart m FULL OUTER JOIN days d ON m.province = d.province AND m.forecast_date = d.forecast_date
"""


def hourly_mart_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each snapshot key: would a refresh insert or update it, with old and new temperature.

    The bounded source is broadcast into an inner join with the streamed
    mart; keys it does not find there are inserts.
    """
    t = Tables(spark, data_dir)
    mart = t("hour_mart", *HOUR_KEY, "temperature").withColumnRenamed("temperature", "old_temperature")
    source = snapshot_to_hour_rows(snapshot_of(spark, data_dir)).select(
        *HOUR_KEY, F.col("temperature").alias("new_temperature")
    )
    updates = mart.join(F.broadcast(source), HOUR_KEY).select(
        *HOUR_KEY, F.lit("update").alias("change"), "old_temperature", "new_temperature"
    )
    inserts = source.join(F.broadcast(updates.select(*HOUR_KEY)), HOUR_KEY, "left_anti").select(
        *HOUR_KEY, F.lit("insert").alias("change"), F.lit(None).cast("double").alias("old_temperature"),
        "new_temperature",
    )
    return updates.unionByName(inserts)


HOURLY_MART_CHANGES_SQL = f"""
WITH {SNAPSHOT_CTE}, {HOUR_SOURCE_CTE}
SELECT s.province_name AS province, s.forecast_date, s.forecast_time,
       CASE WHEN m.province IS NULL THEN 'insert' ELSE 'update' END AS change,
       m.temperature AS old_temperature, s.temperature AS new_temperature
FROM src s LEFT JOIN hour_mart m
  ON m.province = s.province_name AND m.forecast_date = s.forecast_date AND m.forecast_time = s.forecast_time
"""


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark every row of both marts available, rewrite both, and list their keys."""
    t = Tables(spark, data_dir)
    hour = write_table(publish(t("hour_mart", *HOUR_MART_COLUMNS)), "hour_mart")
    day = write_table(publish(t("day_mart", *DAY_MART_COLUMNS)), "day_mart")
    return hour.select(
        F.lit("hour").alias("mart"), "province", "forecast_date", "forecast_time", "is_available"
    ).unionByName(
        day.select(
            F.lit("day").alias("mart"), "province", "forecast_date",
            F.lit(None).cast("string").alias("forecast_time"), "is_available",
        )
    )


PUBLISH_MARTS_SQL = """
SELECT 'hour' AS mart, province, forecast_date, forecast_time, true AS is_available FROM hour_mart
UNION ALL
SELECT 'day' AS mart, province, forecast_date, CAST(NULL AS VARCHAR) AS forecast_time, true AS is_available
FROM day_mart
"""



# Hours in a forecast day.
HOURS_PER_DAY = 24


def hourly_mart_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and forecast day of the hourly mart: hours published, hours missing, first and last hour."""
    mart = Tables(spark, data_dir)("hour_mart", "province", "forecast_date", "forecast_time")
    return mart.groupBy("province", "forecast_date").agg(
        F.count_distinct("forecast_time").alias("hours"),
        (F.lit(HOURS_PER_DAY) - F.count_distinct("forecast_time")).cast("long").alias("missing"),
        F.min("forecast_time").alias("first_hour"),
        F.max("forecast_time").alias("last_hour"),
    )


HOURLY_MART_COVERAGE_SQL = """
SELECT province, forecast_date, count(DISTINCT forecast_time) AS hours,
       CAST(24 - count(DISTINCT forecast_time) AS BIGINT) AS missing,
       min(forecast_time) AS first_hour, max(forecast_time) AS last_hour
FROM hour_mart GROUP BY province, forecast_date
"""

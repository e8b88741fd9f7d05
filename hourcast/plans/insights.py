"""Reports over the forecast history: revisions, forecast skill, daily and monthly summaries.

"Current facts" here means the highest id of every complete business key,
recomputed from the history rather than trusted from ``is_expired``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.operators import versioning as V
from hourcast.operators.marts import DAILY_MEANS, most_common
from hourcast.sources.tables import BUSINESS_KEY, Tables, bounded_broadcast

KEY_COMPLETE_SQL = "province_id IS NOT NULL AND forecast_date IS NOT NULL AND forecast_time IS NOT NULL"

LATEST_PER_KEY_SQL = f"""
latest AS (
  SELECT * FROM (
    SELECT f.*, row_number() OVER (PARTITION BY province_id, forecast_date, forecast_time ORDER BY id DESC) AS rn
    FROM forecast_facts f WHERE {KEY_COMPLETE_SQL}
  ) WHERE rn = 1
)"""


def daily_forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every forecast hour rolled up to province days, with no row cap."""
    facts = Tables(spark, data_dir)("forecast_facts", "id", *BUSINESS_KEY, *DAILY_MEANS, "accumulation")
    latest = V.latest_per_key(facts)
    return latest.groupBy("province_id", "forecast_date").agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.avg(c).alias(c) for c in DAILY_MEANS],
        F.sum("accumulation").alias("accumulation"),
        F.max("id").alias("max_id"),
    )


DAILY_FORECAST_ROLLUP_SQL = f"""
WITH {LATEST_PER_KEY_SQL}
SELECT province_id, forecast_date, count(*) AS hours,
       avg(temperature) AS temperature, avg(feel_like) AS feel_like, avg(humidity) AS humidity,
       avg(cloud_cover) AS cloud_cover, avg(precipitation) AS precipitation,
       CAST(sum(accumulation) AS DECIMAL(22,2)) AS accumulation, max(id) AS max_id
FROM latest GROUP BY province_id, forecast_date
"""


def forecast_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province day: forecast hours, versions, and the most versions of one hour."""
    facts = Tables(spark, data_dir)("forecast_facts", *BUSINESS_KEY)
    per_key = facts.filter(V.key_complete()).groupBy(*BUSINESS_KEY).agg(F.count(F.lit(1)).alias("v"))
    return per_key.groupBy("province_id", "forecast_date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum("v").cast("long").alias("versions"),
        F.max("v").cast("long").alias("max_versions"),
    )


FORECAST_REVISION_COUNTS_SQL = f"""
SELECT province_id, forecast_date, count(*) AS hours, CAST(sum(v) AS BIGINT) AS versions,
       CAST(max(v) AS BIGINT) AS max_versions
FROM (SELECT province_id, forecast_date, forecast_time, count(*) AS v
      FROM forecast_facts WHERE {KEY_COMPLETE_SQL}
      GROUP BY province_id, forecast_date, forecast_time)
GROUP BY province_id, forecast_date
"""


def forecast_revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and final forecast temperature of every revised hour, and their difference."""
    facts = Tables(spark, data_dir)("forecast_facts", "id", "temperature", *BUSINESS_KEY)
    per_key = facts.filter(V.key_complete()).groupBy(*BUSINESS_KEY).agg(
        F.min_by("temperature", "id").alias("first_temperature"),
        F.max_by("temperature", "id").alias("last_temperature"),
        F.count(F.lit(1)).alias("versions"),
    )
    return per_key.filter(F.col("versions") >= 2).select(
        *BUSINESS_KEY,
        "first_temperature",
        "last_temperature",
        (F.col("last_temperature") - F.col("first_temperature")).alias("drift"),
        "versions",
    )


FORECAST_REVISION_DRIFT_SQL = f"""
SELECT province_id, forecast_date, forecast_time,
       first(temperature ORDER BY id) AS first_temperature,
       first(temperature ORDER BY id DESC) AS last_temperature,
       first(temperature ORDER BY id DESC) - first(temperature ORDER BY id) AS drift,
       count(*) AS versions
FROM forecast_facts WHERE {KEY_COMPLETE_SQL}
GROUP BY province_id, forecast_date, forecast_time
HAVING count(*) >= 2
"""


def lead_time_temperature_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute gap to the final forecast of the same hour, per lead time in days."""
    t = Tables(spark, data_dir)
    facts = t("forecast_facts", "id", "date_record", "temperature", *BUSINESS_KEY).filter(V.key_complete())
    cal = t.dim("calendar", "date_key", "full_date")
    key = Window.partitionBy(*BUSINESS_KEY)
    with_final = facts.select(
        "*",
        F.max("id").over(key).alias("final_id"),
        F.max_by("temperature", "id").over(key).alias("final_temperature"),
    ).filter(F.col("id") < F.col("final_id"))
    cr = cal.select(F.col("date_key").alias("_cr"), F.col("full_date").alias("_cr_date"))
    cf = cal.select(F.col("date_key").alias("_cf"), F.col("full_date").alias("_cf_date"))
    dated = with_final.join(cr, F.col("date_record") == F.col("_cr")).join(cf, F.col("forecast_date") == F.col("_cf"))
    leads = dated.select(
        F.datediff("_cf_date", "_cr_date").alias("lead_days"),
        F.abs(F.col("temperature") - F.col("final_temperature")).alias("err"),
    ).filter(F.col("lead_days").between(0, 2) & F.col("err").isNotNull())
    return leads.groupBy("lead_days").agg(F.count(F.lit(1)).alias("facts"), F.avg("err").alias("mae"))


LEAD_TIME_TEMPERATURE_ERROR_SQL = f"""
WITH k AS (
  SELECT f.*, max(id) OVER w AS final_id,
         first_value(temperature) OVER (w ORDER BY id DESC) AS final_temperature
  FROM forecast_facts f
  WHERE {KEY_COMPLETE_SQL}
  WINDOW w AS (PARTITION BY province_id, forecast_date, forecast_time)
), l AS (
  SELECT CAST(cf.full_date - cr.full_date AS INTEGER) AS lead_days,
         abs(k.temperature - k.final_temperature) AS err
  FROM k JOIN calendar cr ON k.date_record = cr.date_key JOIN calendar cf ON k.forecast_date = cf.date_key
  WHERE k.id < k.final_id
)
SELECT lead_days, count(*) AS facts, avg(err) AS mae
FROM l WHERE lead_days BETWEEN 0 AND 2 AND err IS NOT NULL
GROUP BY lead_days
"""


def province_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest and coolest forecast hour and total rain per province day."""
    t = Tables(spark, data_dir)
    facts = t("forecast_facts", "id", "temperature", "accumulation", *BUSINESS_KEY)
    latest = V.latest_per_key(facts)
    # Ordering (-temperature, time) puts the hottest, then earliest, hour first.
    hottest = F.when(
        F.col("temperature").isNotNull(), F.struct((-F.col("temperature")).alias("t"), F.col("forecast_time").alias("h"))
    )
    daily = latest.groupBy("province_id", "forecast_date").agg(
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.min(hottest).alias("_hot"),
        F.sum("accumulation").alias("rain"),
    )
    names = t.dim("provinces", "id", "name_en")
    return daily.join(names, daily.province_id == names.id, "left").select(
        "province_id", "name_en", "forecast_date", "max_temperature", "min_temperature",
        F.col("_hot.h").alias("hottest_time"), "rain",
    )


PROVINCE_DAILY_EXTREMES_SQL = f"""
WITH {LATEST_PER_KEY_SQL}, d AS (
  SELECT province_id, forecast_date, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
         CAST(sum(accumulation) AS DECIMAL(22,2)) AS rain
  FROM latest GROUP BY province_id, forecast_date
), h AS (
  SELECT l.province_id, l.forecast_date, min(l.forecast_time) AS hottest_time
  FROM latest l JOIN d ON l.province_id = d.province_id AND l.forecast_date = d.forecast_date
   AND l.temperature = d.max_temperature
  GROUP BY l.province_id, l.forecast_date
)
SELECT d.province_id, p.name_en, d.forecast_date, d.max_temperature, d.min_temperature, h.hottest_time, d.rain
FROM d LEFT JOIN h ON d.province_id = h.province_id AND d.forecast_date = h.forecast_date
LEFT JOIN provinces p ON d.province_id = p.id
"""


def monthly_rainfall_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total forecast rain, rainy hours and hours per province and month."""
    facts = Tables(spark, data_dir)("forecast_facts", "id", "accumulation", *BUSINESS_KEY)
    latest = V.latest_per_key(facts)
    return (
        latest.withColumn("month", (F.col("forecast_date") / 100).cast("int"))
        .groupBy("province_id", "month")
        .agg(
            F.sum("accumulation").alias("rain"),
            F.count(F.when(F.col("accumulation") > 0, 1)).alias("rainy_hours"),
            F.count(F.lit(1)).alias("hours"),
        )
    )


MONTHLY_RAINFALL_BY_PROVINCE_SQL = f"""
WITH {LATEST_PER_KEY_SQL}
SELECT province_id, CAST(forecast_date // 100 AS INTEGER) AS month,
       CAST(sum(accumulation) AS DECIMAL(22,2)) AS rain,
       count(*) FILTER (WHERE accumulation > 0) AS rainy_hours, count(*) AS hours
FROM latest GROUP BY province_id, CAST(forecast_date // 100 AS INTEGER)
"""


def daily_capture_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture date and time of the newest unexpired fact of each province day."""
    facts = Tables(spark, data_dir)(
        "forecast_facts", "id", "province_id", "forecast_date", "date_record", "time_record", "is_expired"
    )
    current = V.current_rows(facts).filter(F.col("province_id").isNotNull())
    rolled = current.groupBy("province_id", "forecast_date").agg(
        F.max_by(F.struct("date_record", "time_record"), "id").alias("_s"), F.max("id").alias("max_id")
    )
    return rolled.select("province_id", "forecast_date", "_s.date_record", "_s.time_record", "max_id")


DAILY_CAPTURE_STAMP_SQL = """
SELECT province_id, forecast_date,
       first(date_record ORDER BY id DESC) AS date_record,
       first(time_record ORDER BY id DESC) AS time_record,
       max(id) AS max_id
FROM forecast_facts
WHERE NOT is_expired AND province_id IS NOT NULL
GROUP BY province_id, forecast_date
"""


def daily_most_common_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province day's most frequent current description (English name), ties to the lowest."""
    t = Tables(spark, data_dir)
    latest = V.latest_per_key(t("forecast_facts", "id", "description_id", *BUSINESS_KEY))
    kinds = t.dim("weather_kinds", "id", "name_en")
    named = latest.join(kinds, latest.description_id == kinds.id).select(
        "province_id", "forecast_date", F.col("name_en").alias("description")
    )
    return most_common(named, "description", by=["province_id", "forecast_date"])


DAILY_MOST_COMMON_DESCRIPTION_SQL = f"""
WITH {LATEST_PER_KEY_SQL}, c AS (
  SELECT l.province_id, l.forecast_date, k.name_en AS description, count(*) AS n
  FROM latest l JOIN weather_kinds k ON l.description_id = k.id
  GROUP BY l.province_id, l.forecast_date, k.name_en
)
SELECT province_id, forecast_date, description, n FROM (
  SELECT *, row_number() OVER (PARTITION BY province_id, forecast_date ORDER BY n DESC, description) AS r FROM c
) WHERE r = 1
"""


# Relative standard deviation of the distinct-count sketch: about 1%, so
# estimates stay within a few percent even for the largest provinces.
DISTINCT_SKETCH_RSD = 0.01


def approx_distinct_forecast_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct forecast hours and exact fact count per province.

    A HyperLogLog++ sketch per province is built map-side and merged after
    the shuffle, so a province holding a large share of facts costs no more
    than a few kilobytes of state.
    """
    facts = Tables(spark, data_dir)("forecast_facts", "province_id", "forecast_date", "forecast_time")
    return (
        facts.filter(F.col("province_id").isNotNull())
        .groupBy("province_id")
        .agg(
            F.approx_count_distinct(F.struct("forecast_date", "forecast_time"), DISTINCT_SKETCH_RSD).alias("keys"),
            F.count(F.lit(1)).alias("facts"),
        )
    )


# Accuracy of the quantile sketch: rank error at most 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated temperature quartiles and median per province over current forecasts."""
    facts = Tables(spark, data_dir)("forecast_facts", "id", "temperature", *BUSINESS_KEY)
    latest = V.latest_per_key(facts).filter(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    out = latest.groupBy("province_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "province_id", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")
    )


def wet_spells(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Unbroken runs of hours with rain per province, from the newest version of each forecast hour.

    The rows ordered per province are one per forecast hour, so their number
    grows with the calendar, not with the captures.
    """
    hour = F.regexp_extract("forecast_time", r"^([01][0-9]|2[0-3]):00\z", 1).try_cast("int")
    current = V.latest_per_key(facts).filter(F.col("accumulation") > 0).withColumn("_h", hour).filter(F.col("_h").isNotNull())
    days = bounded_broadcast(calendar.select(F.col("date_key").alias("forecast_date"), "full_date"))
    timed = current.join(days, "forecast_date").select(
        "province_id",
        "accumulation",
        F.expr("timestampadd(HOUR, _h, cast(full_date AS timestamp_ntz))").alias("_at"),
        (F.unix_date("full_date") * 24 + F.col("_h")).alias("_n"),
    )
    order = Window.partitionBy("province_id").orderBy("_n")
    runs = timed.withColumn("_run", F.col("_n") - F.row_number().over(order))
    return runs.groupBy("province_id", "_run").agg(
        F.min("_at").alias("starts_at"),
        F.max("_at").alias("ends_at"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("accumulation").cast("decimal(22,2)").alias("rain"),
    ).drop("_run")


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's unbroken stretches of rainy forecast hours, with their length and total rain."""
    t = Tables(spark, data_dir)
    return wet_spells(t("forecast_facts", "id", "accumulation", *BUSINESS_KEY), t("calendar", "date_key", "full_date"))


RAIN_SPELLS_SQL = r"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY province_id, forecast_date, forecast_time ORDER BY id DESC) AS version
  FROM forecast_facts
  WHERE province_id IS NOT NULL AND forecast_date IS NOT NULL AND forecast_time IS NOT NULL
), wet AS (
  SELECT province_id, accumulation, full_date + to_hours(CAST(left(forecast_time, 2) AS INTEGER)) AS rainy_at
  FROM ranked JOIN calendar ON date_key = forecast_date
  WHERE version = 1 AND accumulation > 0 AND regexp_full_match(forecast_time, '([01][0-9]|2[0-3]):00')
), runs AS (
  SELECT *, rainy_at - to_hours(row_number() OVER (PARTITION BY province_id ORDER BY rainy_at)) AS run FROM wet
)
SELECT province_id, min(rainy_at) AS starts_at, max(rainy_at) AS ends_at, count(*) AS hours, CAST(sum(accumulation) AS DECIMAL(22, 2)) AS rain
FROM runs GROUP BY province_id, run
"""

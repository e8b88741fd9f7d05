"""Jobs over the string staging table: each cleaning step on its own, and the whole script.

The steps are the operators of ``hourcast.operators.cleaning``,
``dimensions`` and ``gaps`` applied to the staging table of a data folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.text import blank_to_null, is_blank, normalize_name, to_number
from hourcast.operators import cleaning as C
from hourcast.operators import dimensions as D
from hourcast.operators import gaps as G
from hourcast.sources.storage import write_table
from hourcast.sources.tables import STAGED_FIELDS, Tables, bounded_broadcast

# Run clock used when staged rows carry no capture stamp.
DEFAULT_AS_OF = datetime.datetime(2024, 6, 1, 8, 30, 0)

NUMERIC_FIELDS = ["temperature", "feel_like", "wind_speed", "humidity", "uv_index", "cloud_cover", "precipitation", "accumulation"]


def as_of_column(as_of: datetime.datetime = DEFAULT_AS_OF) -> Column:
    """A zone-less run clock literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _staging(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return Tables(spark, data_dir)("staging_rows", *cols)


def _blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} = '')"


def _num_sql(c: str) -> str:
    return f"TRY_CAST(trim({c}) AS DOUBLE)"


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids and series of staged rows with a province, forecast time and forecast date."""
    return C.drop_missing_keys(_staging(spark, data_dir, "id", "series", *C.KEY_TEXT)).select("id", "series")


DROP_MISSING_KEYS_SQL = f"""
SELECT id, series FROM staging_rows
WHERE NOT {_blank_sql('province')} AND NOT {_blank_sql('forecast_time')} AND NOT {_blank_sql('forecast_date')}
"""


def default_capture_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank capture times and dates filled from the run clock."""
    df = _staging(spark, data_dir, "id", "time_record", "date_record")
    return C.default_capture_time(df, as_of_column())


DEFAULT_CAPTURE_STAMPS_SQL = f"""
SELECT id,
       CASE WHEN {_blank_sql('time_record')} THEN '08:30:00' ELSE time_record END AS time_record,
       CASE WHEN {_blank_sql('date_record')} THEN '01-06-2024' ELSE date_record END AS date_record
FROM staging_rows
"""


def fill_missing_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank rain accumulations become '0'."""
    return C.fill_constant(_staging(spark, data_dir, "id", "accumulation"), "accumulation", "0")


FILL_MISSING_ACCUMULATION_SQL = f"""
SELECT id, CASE WHEN {_blank_sql('accumulation')} THEN '0' ELSE accumulation END AS accumulation FROM staging_rows
"""


def cap_uv_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """UV index read as a number and capped at 11."""
    df = C.numbers(_staging(spark, data_dir, "id", "uv_index"), ["uv_index"])
    return C.cap_value(df, "uv_index", C.UV_INDEX_MAX)


CAP_UV_INDEX_SQL = f"""
SELECT id, CASE WHEN v > 11 THEN 11.0 ELSE v END AS uv_index
FROM (SELECT id, {_num_sql('uv_index')} AS v FROM staging_rows)
"""


def resolve_province_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province text in either language to the lowest matching province id."""
    t = Tables(spark, data_dir)
    df = D.lookup_by_alias(t("staging_rows", "id", "province"), "province", t("provinces"), ["name_vi", "name_en"], "province_id")
    return df.select("id", "province", "province_id")


PROVINCE_ALIASES_SQL = """
province_alias AS (
  SELECT lower(trim(n)) AS alias, min(id) AS pid
  FROM (SELECT id, name_vi AS n FROM provinces UNION ALL SELECT id, name_en FROM provinces)
  WHERE n IS NOT NULL GROUP BY lower(trim(n))
)"""

RESOLVE_PROVINCE_IDS_SQL = f"""
WITH {PROVINCE_ALIASES_SQL}
SELECT s.id, s.province, a.pid AS province_id
FROM staging_rows s LEFT JOIN province_alias a ON lower(trim(s.province)) = a.alias
"""


def resolve_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture and forecast dates (d-M-yyyy or already keys) to calendar keys."""
    t = Tables(spark, data_dir)
    cal = t("calendar", "date_key")
    df = D.lookup_date_key(t("staging_rows", "id", "date_record", "forecast_date"), "date_record", cal, "date_record_key")
    df = D.lookup_date_key(df, "forecast_date", cal, "forecast_date_key")
    return df.select("id", "date_record_key", "forecast_date_key")


def _dmy_key_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') THEN "
        f"CAST(split_part({c}, '-', 3) AS INTEGER) * 10000 + CAST(split_part({c}, '-', 2) AS INTEGER) * 100 "
        f"+ CAST(split_part({c}, '-', 1) AS INTEGER) END"
    )


def _date_key_sql(c: str, alias: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS INTEGER) "
        f"ELSE (SELECT date_key FROM calendar WHERE date_key = {_dmy_key_sql(c)}) END AS {alias}"
    )


RESOLVE_DATE_KEYS_SQL = f"""
SELECT id, {_date_key_sql('date_record', 'date_record_key')}, {_date_key_sql('forecast_date', 'forecast_date_key')}
FROM staging_rows
"""


def grown_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return D.grow_dimension(t("staging_rows", "description"), "description", t("weather_kinds", "id", "name_vi", "name_en"))


def grow_weather_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The description dimension grown by every unknown staged description, written and read back."""
    return write_table(grown_kinds(spark, data_dir).coalesce(1), "weather_kinds")


GROWN_KINDS_SQL = """
grown AS (
  WITH v AS (SELECT DISTINCT description AS d FROM staging_rows WHERE description IS NOT NULL),
  fresh AS (
    SELECT min(d) AS d FROM v
    WHERE NOT EXISTS (SELECT 1 FROM weather_kinds k WHERE lower(k.name_en) = lower(v.d) OR CAST(k.id AS VARCHAR) = v.d)
    GROUP BY lower(d)
  ),
  top AS (SELECT coalesce(max(id), 0) AS m FROM weather_kinds)
  SELECT id, name_vi, name_en FROM weather_kinds
  UNION ALL
  SELECT CAST(top.m + row_number() OVER (ORDER BY fresh.d) AS INTEGER) AS id, CAST(NULL AS VARCHAR) AS name_vi,
         fresh.d AS name_en
  FROM fresh, top
)"""

GROW_WEATHER_KINDS_SQL = f"WITH {GROWN_KINDS_SQL} SELECT * FROM grown"


def resolve_description_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptions to ids of the grown dimension: by either name ignoring case, else as the text of an id."""
    kinds = grow_weather_kinds(spark, data_dir)
    df = D.lookup_exact(_staging(spark, data_dir, "id", "description"), "description", kinds, ["name_vi", "name_en"], "description_id")
    return df.select("id", "description_id")


RESOLVE_DESCRIPTION_IDS_SQL = f"""
WITH {GROWN_KINDS_SQL}, a AS (
  SELECT lower(n) AS alias, min(id) AS did
  FROM (SELECT id, name_vi AS n FROM grown UNION ALL SELECT id, name_en FROM grown)
  WHERE n IS NOT NULL GROUP BY lower(n)
)
SELECT s.id, coalesce(a.did, w.id) AS description_id
FROM staging_rows s LEFT JOIN a ON lower(s.description) = a.alias
LEFT JOIN weather_kinds w ON s.description = CAST(w.id AS VARCHAR)
"""


def resolve_wind_direction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction to the lowest compass point id whose name it contains; ids pass through."""
    t = Tables(spark, data_dir)
    df = D.lookup_by_substring(
        t("staging_rows", "id", "wind_direction"), "wind_direction", t("compass_points"), ["name_en", "name_vi"],
        "wind_direction_id",
    )
    return df.select("id", "wind_direction_id")


def _wind_sql(order: str) -> str:
    return f"""
WITH a AS (SELECT id, name_en AS n FROM compass_points UNION ALL SELECT id, name_vi FROM compass_points)
SELECT s.id,
       CASE WHEN {_blank_sql('s.wind_direction')} THEN NULL
            WHEN regexp_full_match(s.wind_direction, '[0-9]+') THEN TRY_CAST(s.wind_direction AS INTEGER)
            ELSE (SELECT a.id FROM a WHERE a.n IS NOT NULL AND contains(lower(s.wind_direction), lower(a.n))
                  ORDER BY {order} LIMIT 1)
       END AS wind_direction_id
FROM staging_rows s
"""


RESOLVE_WIND_DIRECTION_IDS_SQL = _wind_sql("a.id")


def resolve_wind_direction_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind direction to the compass point with the longest contained name (so NNE is not read as N)."""
    t = Tables(spark, data_dir)
    df = D.lookup_by_substring(
        t("staging_rows", "id", "wind_direction"), "wind_direction", t("compass_points"), ["name_en", "name_vi"],
        "wind_direction_id", prefer="longest",
    )
    return df.select("id", "wind_direction_id")


RESOLVE_WIND_DIRECTION_LONGEST_SQL = _wind_sql("length(a.n) DESC, a.id")


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.numbers(_staging(spark, data_dir, "id", "series", *G.GAP_MEASURES), G.GAP_MEASURES)


def interpolate_measure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank measures filled from their two neighbours in the same series."""
    return G.interpolate_neighbours(_measures(spark, data_dir), G.GAP_MEASURES, ["series"]).select("id", *G.GAP_MEASURES)


def _step1_sql(source: str, cols, partition: str = "PARTITION BY series") -> str:
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}, lead({c}) OVER w AS n_{c}" for c in cols)
    fills = ", ".join(
        f"coalesce({c}, CASE WHEN pid = id - 1 AND nid = id + 1 THEN coalesce(round_even((p_{c} + n_{c}) / 2, 0), p_{c}, n_{c}) END) AS {c}"
        for c in cols
    )
    return f"""
SELECT id, series, {fills} FROM (
  SELECT *, lag(id) OVER w AS pid, lead(id) OVER w AS nid, {lags}
  FROM {source} WINDOW w AS ({partition} ORDER BY id)
)"""


def _numbers_sql(cols, where: str = "") -> str:
    return f"(SELECT id, series, {', '.join(f'{_num_sql(c)} AS {c}' for c in cols)} FROM staging_rows {where})"


INTERPOLATE_MEASURE_GAPS_SQL = (
    f"SELECT id, {', '.join(G.GAP_MEASURES)} FROM ({_step1_sql(_numbers_sql(G.GAP_MEASURES), G.GAP_MEASURES)})"
)


def fill_last_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour interpolation, then a still-blank last row of each series from the row before it."""
    return G.interpolate_then_fill_last(_measures(spark, data_dir), G.GAP_MEASURES, ["series"]).select(
        "id", *G.GAP_MEASURES
    )


def _step2_sql(step1: str, cols) -> str:
    fills = ", ".join(f"CASE WHEN {c} IS NULL AND lead(id) OVER w IS NULL THEN lag({c}) OVER w ELSE {c} END AS {c}" for c in cols)
    return f"SELECT id, {fills} FROM ({step1}) WINDOW w AS (PARTITION BY series ORDER BY id)"


FILL_LAST_ROW_GAPS_SQL = _step2_sql(_step1_sql(_numbers_sql(G.GAP_MEASURES), G.GAP_MEASURES), G.GAP_MEASURES)


def fill_wind_direction_from_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank wind direction takes the previous row's original text in the same series; else blank is NULL."""
    df = _staging(spark, data_dir, "id", "series", "wind_direction")
    w = G._window(["series"], "id")
    prev_ok = F.coalesce(F.lag("id").over(w) == F.col("id") - 1, F.lit(False))
    raw = F.col("wind_direction")
    return df.select(
        "id", F.when(is_blank(raw) & prev_ok, F.lag(raw).over(w)).otherwise(blank_to_null(raw)).alias("wind_direction")
    )


FILL_WIND_DIRECTION_FROM_PREVIOUS_SQL = f"""
SELECT id,
       CASE WHEN {_blank_sql('wind_direction')} AND lag(id) OVER w = id - 1 THEN lag(wind_direction) OVER w
            ELSE nullif(wind_direction, '') END AS wind_direction
FROM staging_rows WINDOW w AS (PARTITION BY series ORDER BY id)
"""


def fill_wind_speed_from_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank wind speed takes the next row's original value in the same series."""
    df = C.numbers(_staging(spark, data_dir, "id", "series", "wind_speed"), ["wind_speed"])
    return G.fill_from_next(df, "wind_speed", ["series"]).select("id", "wind_speed")


FILL_WIND_SPEED_FROM_NEXT_SQL = f"""
SELECT id, CASE WHEN v IS NULL AND lead(id) OVER w = id + 1 THEN lead(v) OVER w ELSE v END AS wind_speed
FROM (SELECT id, series, {_num_sql('wind_speed')} AS v FROM staging_rows)
WINDOW w AS (PARTITION BY series ORDER BY id)
"""


def interpolate_global_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature gaps filled across the whole table as one id sequence, ignoring file borders."""
    df = C.numbers(_staging(spark, data_dir, "id", "temperature"), ["temperature"])
    return G.interpolate_global(df, ["temperature"]).select("id", "temperature")


INTERPOLATE_GLOBAL_SEQUENCE_SQL = f"""
WITH t AS (SELECT id, {_num_sql('temperature')} AS v FROM staging_rows),
s1 AS (
  SELECT t.id, coalesce(t.v, CASE WHEN p.id IS NOT NULL AND n.id IS NOT NULL
                                  THEN coalesce(round_even((p.v + n.v) / 2, 0), p.v, n.v) END) AS v
  FROM t LEFT JOIN t p ON p.id = t.id - 1 LEFT JOIN t n ON n.id = t.id + 1
),
m AS (SELECT max(id) AS mx FROM t)
SELECT s1.id, CASE WHEN s1.id = m.mx AND s1.v IS NULL THEN b.v ELSE s1.v END AS temperature
FROM s1 CROSS JOIN m LEFT JOIN s1 b ON b.id = m.mx - 1
"""


MEASURE_OUTPUT = ["temperature", "feel_like", "wind_speed", "humidity", "uv_index", "cloud_cover", "precipitation"]


def clean_staged_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, gap-filled and capped measures of every staged row with its three keys."""
    df = _staging(spark, data_dir, "id", "series", *C.KEY_TEXT, *G.GAP_MEASURES, "wind_speed", "accumulation")
    df = C.numbers(C.drop_missing_keys(df), [*G.GAP_MEASURES, "wind_speed"])
    df = G.interpolate_then_fill_last(df, G.GAP_MEASURES, ["series"])
    df = C.cap_value(G.fill_from_next(df, "wind_speed", ["series"]), "uv_index", C.UV_INDEX_MAX)
    return df.select("id", *MEASURE_OUTPUT, C.accumulation_mm().alias("accumulation"))


_KEPT_WHERE = (
    f"WHERE NOT {_blank_sql('province')} AND NOT {_blank_sql('forecast_time')} AND NOT {_blank_sql('forecast_date')}"
)

CLEAN_STAGED_MEASURES_SQL = f"""
WITH k AS (SELECT * FROM staging_rows {_KEPT_WHERE}),
nums AS (SELECT id, series, {', '.join(f'{_num_sql(c)} AS {c}' for c in [*G.GAP_MEASURES, 'wind_speed'])},
                CASE WHEN {_blank_sql('accumulation')} THEN CAST(0 AS DECIMAL(12,2))
                     ELSE TRY_CAST(trim(accumulation) AS DECIMAL(12,2)) END AS accumulation FROM k),
s1 AS ({_step1_sql('nums', G.GAP_MEASURES).replace('SELECT id, series,', 'SELECT id, series, wind_speed, accumulation, nid,', 1)}),
s2 AS (
  SELECT id, {', '.join(f'CASE WHEN {c} IS NULL AND lead(id) OVER w IS NULL THEN lag({c}) OVER w ELSE {c} END AS {c}' for c in G.GAP_MEASURES)},
         CASE WHEN wind_speed IS NULL AND lead(id) OVER w = id + 1 THEN lead(wind_speed) OVER w ELSE wind_speed END AS wind_speed,
         accumulation
  FROM s1 WINDOW w AS (PARTITION BY series ORDER BY id)
)
SELECT id, temperature, feel_like, wind_speed, humidity,
       CASE WHEN uv_index > 11 THEN 11.0 ELSE uv_index END AS uv_index, cloud_cover, precipitation, accumulation
FROM s2
"""


def cast_staging_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved staging rows in the typed fact layout; unresolved rows are written aside with a reason."""
    t = Tables(spark, data_dir)
    df = t("staging_rows", "id", *[c for c in STAGED_FIELDS if c not in ("description", "wind_direction")])
    df = D.lookup_by_alias(df, "province", t("provinces"), ["name_vi", "name_en"], "province_id")
    df = D.lookup_date_key(df, "date_record", t("calendar", "date_key"), "date_record_key")
    df = D.lookup_date_key(df, "forecast_date", t("calendar", "date_key"), "forecast_date_key")
    df = C.numbers(df, MEASURE_OUTPUT).withColumn("accumulation", C.accumulation_mm())
    facts, rejects = C.to_fact_schema(df)
    write_table(rejects.select("id", "province", "date_record", "forecast_date", "forecast_time", "reason"), "staging_rejects")
    return facts.select(
        "id", "province_id", "time_record", F.col("date_record_key").alias("date_record"), "forecast_time",
        F.col("forecast_date_key").alias("forecast_date"), *MEASURE_OUTPUT, "accumulation",
    )


CAST_STAGING_TO_FACTS_SQL = f"""
WITH {PROVINCE_ALIASES_SQL}, r AS (
  SELECT s.*, a.pid AS province_id,
         {_date_key_sql('s.date_record', 'date_record_key')}, {_date_key_sql('s.forecast_date', 'forecast_date_key')}
  FROM staging_rows s LEFT JOIN province_alias a ON lower(trim(s.province)) = a.alias
)
SELECT id, province_id, time_record, date_record_key AS date_record, forecast_time, forecast_date_key AS forecast_date,
       {', '.join(f'{_num_sql(c)} AS {c}' for c in MEASURE_OUTPUT)},
       CASE WHEN {_blank_sql('accumulation')} THEN CAST(0 AS DECIMAL(12,2))
            ELSE TRY_CAST(trim(accumulation) AS DECIMAL(12,2)) END AS accumulation
FROM r
WHERE province_id IS NOT NULL AND date_record_key IS NOT NULL AND forecast_date_key IS NOT NULL
  AND NOT {_blank_sql('forecast_time')}
"""


def last_staging_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest id and row count of every series."""
    return (
        _staging(spark, data_dir, "id", "series")
        .groupBy("series")
        .agg(F.max("id").alias("max_id"), F.count(F.lit(1)).alias("rows"))
    )


LAST_STAGING_ID_SQL = "SELECT series, max(id) AS max_id, count(*) AS rows FROM staging_rows GROUP BY series"


def normalize_staged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct staged province text, its matching form, whether it names a province, and its rows."""
    t = Tables(spark, data_dir)
    counts = t("staging_rows", "province").filter(F.col("province").isNotNull()).groupBy("province").agg(
        F.count(F.lit(1)).alias("rows")
    )
    aliases = D.alias_table(t("provinces"), ["name_vi", "name_en"], normalize_name).select(
        F.col("_alias"), F.lit(True).alias("_hit")
    )
    joined = counts.join(bounded_broadcast(aliases), normalize_name("province") == F.col("_alias"), "left")
    return joined.select(
        "province", normalize_name("province").alias("normalized"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"), "rows",
    )


NORMALIZE_STAGED_NAMES_SQL = f"""
WITH {PROVINCE_ALIASES_SQL}
SELECT province, lower(trim(province)) AS normalized,
       lower(trim(province)) IN (SELECT alias FROM province_alias) AS matched, count(*) AS rows
FROM staging_rows WHERE province IS NOT NULL GROUP BY province
"""


def new_description_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staged descriptions that no description name equals ignoring case, with their rows."""
    t = Tables(spark, data_dir)
    counts = t("staging_rows", "description").filter(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("rows")
    )
    aliases = D.alias_table(t("weather_kinds"), ["name_vi", "name_en"], F.lower).select("_alias")
    return counts.join(bounded_broadcast(aliases), F.lower("description") == F.col("_alias"), "left_anti")


NEW_DESCRIPTION_VALUES_SQL = """
WITH a AS (SELECT DISTINCT lower(n) AS alias
           FROM (SELECT name_en AS n FROM weather_kinds UNION ALL SELECT name_vi FROM weather_kinds) WHERE n IS NOT NULL)
SELECT description, count(*) AS rows FROM staging_rows
WHERE description IS NOT NULL AND lower(description) NOT IN (SELECT alias FROM a)
GROUP BY description
"""


def staging_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and staged column: rows, blank values, and non-numeric values of numeric columns.

    Counts are aggregated per series first (one pass, partial aggregation)
    and only the small per-series result is unpivoted to one row per column.
    """
    df = _staging(spark, data_dir, "series", *STAGED_FIELDS)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in STAGED_FIELDS:
        aggs.append(F.count(F.when(is_blank(c), 1)).alias(f"blank__{c}"))
        bad = F.count(F.when(~is_blank(c) & to_number(c).isNull(), 1)) if c in NUMERIC_FIELDS else F.lit(0).cast("long")
        aggs.append(bad.alias(f"bad__{c}"))
    per_series = df.groupBy("series").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"blank__{c}").alias("blank"), F.col(f"bad__{c}").alias("bad"))
                for c in STAGED_FIELDS
            ]
        )
    ).alias("_c")
    return per_series.select("series", "rows", stacked).select("series", "_c.column", "rows", "_c.blank", "_c.bad")


STAGING_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT series, '{c}' AS "column", count(*) AS rows, count(*) FILTER (WHERE {_blank_sql(c)}) AS blank,
       {f"count(*) FILTER (WHERE NOT {_blank_sql(c)} AND {_num_sql(c)} IS NULL)" if c in NUMERIC_FIELDS else "CAST(0 AS BIGINT)"} AS bad
FROM staging_rows GROUP BY series"""
    for c in STAGED_FIELDS
)


def clean_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning script over the staging table.

    The description dimension is grown from the rows that have keys and written first, so every id a
    cleaned row refers to exists in a stored dimension version.
    """
    t = Tables(spark, data_dir)
    keyed = C.drop_missing_keys(t("staging_rows", "description", *C.KEY_TEXT))
    known = t("weather_kinds", "id", "name_vi", "name_en")
    kinds = write_table(D.grow_dimension(keyed, "description", known), "weather_kinds")
    cleaned = C.clean_staging(
        t("staging_rows"), t("provinces"), t("calendar", "date_key"), kinds, t("compass_points"), as_of_column()
    )
    return cleaned.select(*C.CLEANED_COLUMNS)

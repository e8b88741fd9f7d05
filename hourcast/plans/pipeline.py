"""The whole refresh: crawled pages through staging, cleaning and load to both published marts.

Stages, each a lazy DataFrame plan; tables are written (and read back) where
a later stage must see a stored version or where lineage should be cut:

1. source health report, audit of failed fetches, quarantine of failed links;
2. hour rows extracted from the pages of enabled links, stitched per capture;
3. staging rows: the 15 text fields, a series per capture, dense arrival ids;
4. cleaning, with the description dimension grown and stored first;
5. load: typed facts appended as a new batch with fresh ids; superseded
   versions expired on the forecast dates of the new and the newest stored batch;
6. snapshot of the newest current facts, merged into the hourly mart and
   rolled up into the daily mart, both published, on the snapshot's dates.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourcast.functions.text import capture_stamps, landing_name, region_of
from hourcast.operators import cleaning as C
from hourcast.operators import dimensions as D
from hourcast.operators.extraction import extract_hour_rows
from hourcast.operators.marts import (
    DAY_MART_COLUMNS,
    HOUR_MART_COLUMNS,
    merge_days,
    merge_hours,
    snapshot_to_day_rows,
    snapshot_to_hour_rows,
    unpublished,
)
from hourcast.operators.sequence import assign_sequence
from hourcast.operators.snapshot import SNAPSHOT_ROWS, build_snapshot
from hourcast.plans import control
from hourcast.plans.landing import STAGING_COLUMNS
from hourcast.plans.warehouse import FACT_COLUMNS, load_batch
from hourcast.sources.dated_tables import merge_on_dates, read_if_exists, stored_or
from hourcast.sources.storage import new_table_path, write_table
from hourcast.sources.tables import Tables, bounded_broadcast

DEFAULT_AS_OF = datetime.datetime(2024, 6, 1, 8, 30, 0)


REJECT_COLUMNS = ["id", "series", "province", "date_record", "forecast_date", "forecast_time", "reason"]
MISSING_KEY = "missing key"
RUN_LOG_SCHEMA = "batch_id long, stage string, rows_in long, rows_out long, rejected long, ended_at timestamp_ntz"


def _text(c: Column) -> Column:
    """A number as staged text: whole values without a trailing '.0'."""
    return F.regexp_replace(c.cast("string"), r"\.0\z", "")


def hour_rows_to_staging(rows: DataFrame) -> DataFrame:
    """Extracted hour rows as staging text rows, one series per capture, ids in arrival order."""
    time_s, date_s, _ = capture_stamps(F.col("captured_at"))
    staged = rows.select(
        "captured_at",
        "link_id",
        "position",
        region_of("location").alias("province"),
        time_s.alias("time_record"),
        date_s.alias("date_record"),
        "forecast_time",
        F.date_format("forecast_date", "dd-MM-yyyy").alias("forecast_date"),
        _text(F.col("temperature")).alias("temperature"),
        _text(F.col("feel_like")).alias("feel_like"),
        "description",
        "wind_direction",
        _text(F.col("wind_speed")).alias("wind_speed"),
        _text(F.col("humidity")).alias("humidity"),
        _text(F.col("uv_index")).alias("uv_index"),
        _text(F.col("cloud_cover")).alias("cloud_cover"),
        _text(F.col("precipitation")).alias("precipitation"),
        F.col("accumulation").cast("string").alias("accumulation"),
        landing_name(F.col("location"), F.col("captured_at")).alias("series"),
    )
    numbered = assign_sequence(staged, ["captured_at", "link_id", "position"])
    return numbered.select(*STAGING_COLUMNS)


def cleaned_to_facts(
    cleaned: DataFrame, first_id: Column | int, batch_id: int, keep: tuple[str, ...] | list[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows as typed facts of one load batch with dense ids from ``first_id``; plus rejects.

    ``keep=["staging_id"]`` adds the id of the staging row a fact came from.
    """
    facts, rejects = C.to_fact_schema(cleaned)
    typed = facts.select(
        F.col("id").alias("staging_id"),
        "province_id",
        "time_record",
        F.col("date_record_key").alias("date_record"),
        "forecast_time",
        F.col("forecast_date_key").alias("forecast_date"),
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
        F.lit(False).alias("is_expired"),
        F.lit(batch_id).cast("long").alias("batch_id"),
    )
    numbered = assign_sequence(typed, ["staging_id"], start=first_id)
    return numbered.select(*FACT_COLUMNS, *keep), rejects


def refresh_marts(
    facts: DataFrame, dims: dict[str, DataFrame], hour_mart: DataFrame, day_mart: DataFrame, store: str, n: int = SNAPSHOT_ROWS
) -> dict[str, DataFrame]:
    """Merge the newest ``n`` current facts into both marts, kept by date in ``store``; returns them and the snapshot (cached).

    Where ``store`` holds no marts yet, ``hour_mart`` and ``day_mart`` are merged with and become the first ones.
    """
    snapshot = build_snapshot(facts, dims["provinces"], dims["calendar"], dims["weather_kinds"], dims["compass_points"], n=n).cache()
    hours, days = snapshot_to_hour_rows(snapshot), snapshot_to_day_rows(snapshot)
    return {
        "snapshot": snapshot,
        "hour_mart": merge_on_dates(hour_mart, f"{store}/hour_mart", hours, merge_hours, unpublished()),
        "day_mart": merge_on_dates(day_mart, f"{store}/day_mart", days, merge_days, unpublished()),
    }


def grow_stored_kinds(staging: DataFrame, kinds: DataFrame, path: str) -> DataFrame:
    """Add the new descriptions of ``staging`` to the dimension stored at ``path``; ``kinds`` is the first one there.

    Members are only ever appended, so ids that stored facts refer to keep their meaning.
    """
    spark = kinds.sparkSession
    stored = read_if_exists(spark, path, kinds.schema)
    known = kinds if stored is None else stored
    grown = D.grow_dimension(C.drop_missing_keys(staging), "description", known)
    added = grown if stored is None else grown.join(known.select("id"), "id", "left_anti").select(*kinds.columns)
    added.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(kinds.schema).parquet(path)


def rejected_rows(staging: DataFrame, rejects: DataFrame) -> DataFrame:
    """Every staging row that doesn't become a fact, with the reason: keys that are missing, or that don't resolve."""
    keyless = staging.join(C.drop_missing_keys(staging).select("id"), "id", "left_anti").withColumn("reason", F.lit(MISSING_KEY))
    return rejects.select(*REJECT_COLUMNS).unionByName(keyless.select(*REJECT_COLUMNS))


class StageLog:
    """What each stage of a run took in, passed on and rejected.

    Rows are counted while a stage's table is written, by ``counted``.  Only pages are counted apart, from one narrow column.
    """

    def __init__(self) -> None:
        self.entries: list[tuple] = []

    def counted(self, df: DataFrame, name: str, **also: Column) -> tuple[DataFrame, Observation]:
        """``df`` with an observation of its ``rows``, and of those for which each condition in ``also`` holds."""
        observation = Observation(name)
        return df.observe(observation, F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(k) for k, c in also.items()]), observation

    def add(self, stage: str, rows_in: int, rows_out: int, rejected: int = 0) -> None:
        """Note one stage, which has just ended."""
        self.entries.append((stage, rows_in, rows_out, rejected, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)))


    def append(self, spark: SparkSession, path: str, batch_id: int) -> DataFrame:
        """Append the run's stages to the log at ``path``, with the load batch that they made; returns the whole log."""
        rows = spark.createDataFrame([(batch_id, *e) for e in self.entries], RUN_LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(path)
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def run_pipeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.datetime = DEFAULT_AS_OF,
    allow_unhealthy: bool = False,
    store: str | None = None,
) -> dict[str, DataFrame]:
    """Run every stage once over the tables of ``data_dir``; returns each written table read back.

    The health report is written first.  The run stops there when a crawl
    configuration is unhealthy, unless ``allow_unhealthy`` is set.

    Facts and marts are kept by forecast date in the folder ``store``, a new one by default.  The first run fills
    it from ``data_dir``; later ones read and write only the dates that they change.  There are also the description
    dimension, which only grows, and ``run_log``, with the rows that each stage took in, passed on and rejected.
    """
    t = Tables(spark, data_dir)
    store = store or new_table_path(spark, "warehouse")
    log = StageLog()
    configs = t("crawl_configs", "id", "flag", "status")
    out: dict[str, DataFrame] = {"health": write_table(control.unhealthy_sources(configs).coalesce(1), "source_health")}
    if not allow_unhealthy:
        control.assert_healthy(configs)

    links = t("source_links", "id", "link", "flag")
    pages = t("forecast_pages", "page_id", "link_id", "captured_at", "day_offset", "html")
    out["audit"] = write_table(control.crawl_audit_rows(links, pages), "crawl_audit")
    out["links"] = write_table(control.quarantine_links(links, pages), "source_links")

    enabled = t.dim("source_links", "id", "flag").filter(F.col("flag")).select(F.col("id").alias("link_id"))
    rows = extract_hour_rows(pages.join(enabled, "link_id", "left_semi"))
    staged, seen = log.counted(hour_rows_to_staging(rows), "staged")
    out["staging"] = write_table(staged, "staging_rows")
    log.add("EXTRACT", pages.select("link_id").join(enabled, "link_id", "left_semi").count(), seen.get["rows"])

    kinds = grow_stored_kinds(out["staging"], t("weather_kinds", "id", "name_vi", "name_en"), f"{store}/weather_kinds")
    as_of_col = F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    cleaned = C.clean_staging(
        out["staging"], t.dim("provinces"), t.dim("calendar", "date_key"), bounded_broadcast(kinds), t.dim("compass_points"), as_of_col
    )

    history = stored_or(t("forecast_facts", *FACT_COLUMNS), f"{store}/forecast_facts")
    top = history.agg(F.coalesce(F.max("id"), F.lit(0)).alias("i"), F.coalesce(F.max("batch_id"), F.lit(0)).alias("b")).first()
    batch, rejects = cleaned_to_facts(cleaned, int(top["i"]) + 1, int(top["b"]) + 1)
    refused, lost = log.counted(rejected_rows(out["staging"], rejects), "refused", keyless=F.col("reason") == MISSING_KEY)
    out["rejects"] = write_table(refused, "staging_rejects")
    n_keyed = seen.get["rows"] - lost.get["keyless"]
    log.add("TRANSFORM", seen.get["rows"], n_keyed, lost.get["keyless"])
    # The stored newest batch may not be expired against older ones yet, so its dates are gone through as well.
    newest = history.filter(F.col("batch_id") == int(top["b"]))
    facts = load_batch(history, f"{store}/forecast_facts", batch, recheck=newest)
    out["facts"] = facts
    n_unresolved = lost.get["rows"] - lost.get["keyless"]
    log.add("LOAD", n_keyed, n_keyed - n_unresolved, n_unresolved)

    dims = {
        "provinces": t.dim("provinces", "id", "name_vi"),
        "calendar": t.dim("calendar", "date_key", "full_date"),
        "weather_kinds": bounded_broadcast(kinds.select("id", "name_vi")),
        "compass_points": t.dim("compass_points", "id", "name_vi"),
    }
    marts = refresh_marts(facts, dims, t("hour_mart", *HOUR_MART_COLUMNS), t("day_mart", *DAY_MART_COLUMNS), store)
    snapshot, newest_rows = log.counted(marts["snapshot"].coalesce(1), "snapshot")
    out |= marts | {"snapshot": write_table(snapshot, "forecast_snapshot")}
    marts["snapshot"].unpersist()
    log.add("DATAMART", newest_rows.get["rows"], newest_rows.get["rows"])
    out["log"] = log.append(spark, f"{store}/run_log", int(top["b"]) + 1)
    return out


def run_forecast_refresh(spark: SparkSession, data_dir: str, allow_unhealthy: bool = True) -> DataFrame:
    """Run the whole chain from crawled pages to both published marts; returns the hourly mart.

    By default, sources that the health check reports don't stop it: their pages are stored already.
    """
    return run_pipeline(spark, data_dir, allow_unhealthy=allow_unhealthy)["hour_mart"]

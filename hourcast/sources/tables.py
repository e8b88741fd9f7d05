"""Readers for the warehouse's tables, stored as one Parquet dataset per table.

A data folder holds ``<name>.parquet`` for each table.  Readers project only
the columns a job asks for, so the Parquet scan reads no other column chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimensions and control tables have a fixed, small size; above this many rows
# a table is not broadcast and joins fall back to a shuffle.
BROADCAST_ROW_LIMIT = 200_000

MEASURES = ["temperature", "feel_like", "wind_speed", "humidity", "uv_index", "cloud_cover", "precipitation"]

STAGED_FIELDS = [
    "province",
    "time_record",
    "date_record",
    "forecast_time",
    "forecast_date",
    "temperature",
    "feel_like",
    "description",
    "wind_direction",
    "wind_speed",
    "humidity",
    "uv_index",
    "cloud_cover",
    "precipitation",
    "accumulation",
]

BUSINESS_KEY = ["province_id", "forecast_date", "forecast_time"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan table ``name`` in ``data_dir``, projecting ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def arriving_files(spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the Parquet files in ``folder``; all new files form one micro-batch unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check scans at most ``max_rows + 1`` rows.  A larger table is returned
    unmarked and joins with it shuffle instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when a scan yields fewer splits than slots.

    CPU-heavy per-row work (page parsing) should use every core.  A large
    table already arrives in many splits and is left alone, so its raw rows
    are never shuffled; only a small table read as one or two splits is
    redistributed round-robin.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


class Tables:
    """The tables of one data folder, read lazily with column projection."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, list(columns) or None)

    def dim(self, name: str, *columns: str) -> DataFrame:
        """A dimension or control table, broadcast after a size check."""
        return bounded_broadcast(self(name, *columns))

"""Spark session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: zone-less clocks are read in UTC, AQE re-plans
# joins and coalesces shuffle partitions at run time, skewed join partitions
# (one province holds about a tenth of all rows) are split.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "hourcast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the SQL settings the jobs rely on in an existing session."""
    for k in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ):
        spark.conf.set(k, DEFAULT_CONF[k])

"""Where jobs write: a shared folder named by the cluster's checkpoint setting.

Every job that "writes a table" writes Parquet into a fresh folder under the
shared checkpoint root and returns the table read back from there.  Reading
back cuts the lineage (the written files are the new source of truth, and a
lost executor recomputes from them instead of from the raw inputs) and makes
every sink observable.  Folders are never rewritten in place: a new version is
a new folder, so a job can read the previous version while writing the next.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else one under the warehouse folder.

    The checkpoint folder is only filled in when the session has none, and
    then with a folder under ``spark.sql.warehouse.dir``, which a cluster
    keeps on shared storage.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_hourcast_work"
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one written version of table ``name``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/{name}/v{stamp}-{uuid.uuid4().hex[:10]}"


def write_table(
    df: DataFrame,
    name: str,
    partition_by: list[str] | None = None,
    path: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write ``df`` as a new Parquet version of ``name`` and return it read back."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.schema(df.schema).parquet(target)

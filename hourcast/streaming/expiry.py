"""Keeping fact expiry current while load batches stream in, late or repeated.

The fact store is append-only:

* ``<store>/facts``: fact rows, partitioned by forecast date; a fact id
  already present is never written again, which makes every batch idempotent;
* ``<store>/expired``: ids found superseded, one partition per micro-batch.

A fact is expired when it was stored expired or its id is in the expired log.
Each micro-batch reads only the forecast dates it carries and recomputes
expiry only for the business keys it touches, so
a late batch with lower ids expires itself against newer facts, and a newer
batch expires the older versions of its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourcast.operators.versioning import key_complete
from hourcast.sources.dated_tables import on_dates_of, read_if_exists
from hourcast.sources.tables import BUSINESS_KEY, arriving_files

EXPIRY_COLUMNS = ["id", "batch_id", *BUSINESS_KEY, "is_expired"]


def superseded_ids(facts: DataFrame) -> DataFrame:
    """Ids (with their batch) of facts with a complete key and a higher id for the same key."""
    newest = F.max("id").over(Window.partitionBy(*BUSINESS_KEY))
    flagged = facts.withColumn("_newest", newest).filter(key_complete() & (F.col("id") < F.col("_newest")))
    return flagged.select("id", F.col("batch_id").cast("long").alias("batch_id"))


def apply_fact_batch(spark: SparkSession, batch: DataFrame, store: str, epoch_id: int) -> None:
    """Append the facts in ``batch`` not stored yet, then log the ids its keys make superseded.

    A load batch may arrive in any number of parts: what counts as stored is the fact's id.

    Expiry is recomputed for every key the micro-batch carries, fresh or
    already applied, so a micro-batch replayed after a failure between the
    two writes still completes its expiry; the log is a set, so repeats are
    harmless.
    """
    facts_path, expired_path = f"{store}/facts", f"{store}/expired"
    incoming = batch.select(*EXPIRY_COLUMNS).dropDuplicates(["id"]).cache()
    if incoming.isEmpty():
        incoming.unpersist()
        return
    fresh = incoming
    stored = read_if_exists(spark, facts_path)
    if stored is not None:
        fresh = incoming.join(on_dates_of(stored, incoming).select("id"), "id", "left_anti")
    fresh.write.mode("append").partitionBy("forecast_date").parquet(facts_path)
    touched = incoming.filter(key_complete()).select(*BUSINESS_KEY).distinct()
    history = on_dates_of(spark.read.parquet(facts_path), incoming).join(touched, BUSINESS_KEY, "left_semi")
    superseded_ids(history).withColumn("epoch", F.lit(epoch_id)).write.mode("append").partitionBy("epoch").parquet(
        expired_path
    )
    incoming.unpersist()


def start_fact_expiry(
    spark: SparkSession, source: str, schema: str, store: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Apply every fact file that has arrived in ``source`` (``availableNow``) to the store."""
    stream = arriving_files(spark, source, schema, files_per_batch)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_fact_batch(spark, df, store, epoch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def fact_state(spark: SparkSession, store: str) -> DataFrame:
    """Every stored fact with its current expiry."""
    facts = spark.read.parquet(f"{store}/facts")
    expired = read_if_exists(spark, f"{store}/expired")
    if expired is None:
        return facts.select("id", F.col("batch_id").cast("long"), "is_expired")
    flagged = expired.select("id").distinct().withColumn("_x", F.lit(True))
    return facts.join(flagged, "id", "left").select(
        "id", F.col("batch_id").cast("long"), (F.col("is_expired") | F.col("_x").isNotNull()).alias("is_expired")
    )

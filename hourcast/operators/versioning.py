"""Versioned fact history: every load appends, the highest id of a business key is current.

All operators partition by the full business key (province, forecast date,
forecast time), which is fine-grained, so a province holding a tenth of all
facts still spreads over many partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.sources.tables import BUSINESS_KEY, bounded_broadcast


def key_complete(keys: Sequence[str] = BUSINESS_KEY) -> Column:
    """True when no part of the business key is NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def expire_superseded(facts: DataFrame, keys: Sequence[str] = BUSINESS_KEY, id_col: str = "id") -> DataFrame:
    """Flag every fact that a higher id of the same complete key supersedes.

    Expiry is never undone, and rows with a NULL key part never expire.  One
    shuffle by key; the per-key maximum is a window aggregate, so no join back.
    """
    newest = F.max(id_col).over(Window.partitionBy(*keys))
    superseded = key_complete(keys) & (F.col(id_col) < newest)
    return facts.withColumn("is_expired", F.coalesce(F.col("is_expired"), F.lit(False)) | superseded)


def current_rows(facts: DataFrame) -> DataFrame:
    """Facts not marked expired, as the last load left them."""
    return facts.filter(~F.col("is_expired"))


def latest_per_key(facts: DataFrame, keys: Sequence[str] = BUSINESS_KEY, id_col: str = "id") -> DataFrame:
    """The highest-id fact of each complete business key, whatever ``is_expired`` says.

    Planned as a top-1 window; Spark inserts a partial group limit before the
    shuffle, so only each partition's local winners are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(id_col).desc())
    return (
        facts.filter(key_complete(keys))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def duplicate_keys(facts: DataFrame, keys: Sequence[str] = BUSINESS_KEY, id_col: str = "id") -> DataFrame:
    """Complete business keys with more than one version, their newest id and version count."""
    return (
        facts.filter(key_complete(keys))
        .groupBy(*keys)
        .agg(F.max(id_col).alias("max_id"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )


def expiry_batches(
    facts: DataFrame, keys: Sequence[str] = BUSINESS_KEY, id_col: str = "id", batch_col: str = "batch_id"
) -> DataFrame:
    """Add ``expired_in_batch``: the load batch whose arrival expires each fact.

    Replaying loads in batch order, a fact with a complete key expires when the
    first batch carrying a higher id of its key is applied (or with its own
    batch, when that already holds a higher id).  That batch is the smallest
    batch id among the higher-id versions of the key, never below the fact's
    own batch.  It is NULL for facts that are still current.  The state of the
    history after batch ``b`` is then ``batch_id <= b`` with
    ``is_expired = expired_in_batch <= b``; one window pass gives every state.
    """
    higher = Window.partitionBy(*keys).orderBy(F.col(id_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    first_higher_batch = F.min(batch_col).over(higher)
    expired_in = F.when(
        key_complete(keys) & first_higher_batch.isNotNull(), F.greatest(first_higher_batch, F.col(batch_col))
    )
    return facts.withColumn("expired_in_batch", expired_in)


def state_after_batch(history: DataFrame, batch: int | Column, batch_col: str = "batch_id") -> DataFrame:
    """The fact table as it stood after applying batch ``batch`` (see ``expiry_batches``)."""
    b = batch if isinstance(batch, Column) else F.lit(batch)
    return history.filter(F.col(batch_col) <= b).withColumn(
        "is_expired", F.coalesce(F.col("expired_in_batch") <= b, F.lit(False))
    )


def retract_batch(facts: DataFrame, batch: int, keys: Sequence[str] = BUSINESS_KEY) -> DataFrame:
    """The history without load batch ``batch``; of each key it held, the newest remaining fact is current again.

    Only the keys of that batch can change.  Their newest remaining ids are a
    small table, broadcast after a size check, so the history is streamed past it.
    """
    remaining = facts.filter(F.col("batch_id") != batch)
    held = facts.filter((F.col("batch_id") == batch) & key_complete(keys)).select(*keys).distinct()
    newest = remaining.join(bounded_broadcast(held), list(keys), "left_semi").groupBy(*keys).agg(F.max("id").alias("_newest"))
    marked = remaining.join(bounded_broadcast(newest), list(keys), "left")
    expired = F.when(F.col("_newest").isNotNull(), F.col("id") < F.col("_newest")).otherwise(F.col("is_expired"))
    return marked.withColumn("is_expired", expired).select(*facts.columns)

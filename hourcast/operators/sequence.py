"""Dense, gap-free row numbers in a global order, assigned in parallel.

``row_number()`` over an unpartitioned window would funnel every row through
one task.  Instead rows are range-partitioned and sorted on the order
columns, each partition numbers its own rows (``monotonically_increasing_id``
is a per-partition counter in the low bits), and a prefix sum of the
per-partition counts, one row per partition, turns those local numbers into
global ones.  The tagged rows are checkpointed so that counting and numbering
see the very same partitions even if an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.sources.storage import shared_root


def assign_sequence(df: DataFrame, order: Sequence[Column | str], out: str = "id", start: int = 1) -> DataFrame:
    """Add ``out``: ``start``, ``start + 1``, ... following ``order`` (ties broken by the sort)."""
    shared_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a prefix sum over a few hundred rows at most.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    local_index = F.col("_local") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, (F.col("_off") + local_index + F.lit(start)).cast("long")).drop(
        "_pid", "_local", "_off"
    )

"""Updates and selections on small control tables (configurations, links)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.sources.tables import bounded_broadcast


def update_where(df: DataFrame, match: Column, assignments: Mapping[str, Column | object]) -> DataFrame:
    """Rows where ``match`` holds take the ``assignments``; other rows are unchanged.

    An UPDATE ... SET ... WHERE on an immutable table: the result is a new
    table version with the same rows.
    """
    cond = F.coalesce(match, F.lit(False))
    return df.withColumns(
        {c: F.when(cond, v if isinstance(v, Column) else F.lit(v)).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def update_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str], assignments: Mapping[str, Column | object]
) -> DataFrame:
    """Rows whose ``on`` columns appear in ``keys`` take the ``assignments`` (a keyed UPDATE).

    The key table is broadcast after a size check and matched with a left join.
    """
    marked = keys.select(*on).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(bounded_broadcast(marked), list(on), "left")
    return update_where(joined, F.col("_hit"), assignments).drop("_hit").select(*df.columns)


def filter_sources(registry: DataFrame, enabled: bool = True, status: str | None = None) -> DataFrame:
    """Links or configurations by flag, and optionally by status ignoring case and trailing spaces."""
    cond = F.col("flag") if enabled else ~F.col("flag")
    if status is not None:
        cond = cond & (F.upper(F.rtrim(F.col("status"))) == F.lit(status.upper()))
    return registry.filter(cond)

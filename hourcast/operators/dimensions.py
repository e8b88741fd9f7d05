"""Resolving staged text against dimensions, and growing a dimension with new members.

Dimensions are small, fixed-size tables.  Lookups unpivot a dimension's
names into (alias, id) pairs so that "matches either language" becomes one
equi-join on the alias, broadcast to the staged rows, instead of a join with
an OR condition (which Spark could only plan as a nested loop).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.functions.text import dmy_to_key, is_key, key_to_int, normalize_name
from hourcast.operators.sequence import assign_sequence
from hourcast.sources.tables import bounded_broadcast

# Up to this many names a containment lookup is one expression; beyond, a join on substrings.
CONTAINS_ALIAS_LIMIT = 1_000


def alias_table(dim: DataFrame, aliases: Sequence[str], normalize, id_col: str = "id") -> DataFrame:
    """(alias, id) with the lowest id for each normalised alias of the dimension."""
    names = dim.select(F.col(id_col).alias("_id"), F.explode(F.array(*[F.col(a) for a in aliases])).alias("_name"))
    return (
        names.filter(F.col("_name").isNotNull())
        .select("_id", normalize(F.col("_name")).alias("_alias"))
        .groupBy("_alias")
        .agg(F.min("_id").alias("_id"))
    )


def lookup_by_alias(
    df: DataFrame,
    col: str,
    dim: DataFrame,
    aliases: Sequence[str],
    out: str,
    normalize=normalize_name,
    id_col: str = "id",
) -> DataFrame:
    """Add ``out``: the lowest dimension id one of whose ``aliases`` equals ``col`` after ``normalize``.

    Unmatched rows keep their text and get NULL; the row count never changes.
    """
    table = bounded_broadcast(alias_table(dim, aliases, normalize, id_col))
    joined = df.join(table, normalize(F.col(col)) == F.col("_alias"), "left")
    return joined.withColumn(out, F.col("_id").cast("int")).drop("_alias", "_id")


def lookup_date_key(df: DataFrame, col: str, calendar: DataFrame, out: str) -> DataFrame:
    """Add ``out``: an all-digit value as the key itself (unchecked), else the calendar key of d-M-yyyy text.

    Day-month-year text gives a candidate yyyymmdd key that must exist in the
    calendar, so impossible days such as 31-02 resolve to NULL.
    """
    keys = bounded_broadcast(calendar.select(F.col("date_key").alias(f"_{out}")))
    candidate = dmy_to_key(F.col(col))
    joined = df.join(keys, candidate == F.col(f"_{out}"), "left")
    return joined.withColumn(out, F.when(is_key(col), key_to_int(col)).otherwise(F.col(f"_{out}"))).drop(f"_{out}")


def new_members(df: DataFrame, col: str, dim: DataFrame, id_col: str = "id", name_col: str = "name_en") -> DataFrame:
    """Distinct staged values unknown to the dimension, one per lower-cased form.

    A value is known when a member's ``name_col`` equals it ignoring case or
    it is the decimal text of a member id.  Of the case variants of a new
    value the smallest by code point is kept.
    """
    values = df.select(F.col(col).alias("_v")).filter(F.col("_v").isNotNull()).distinct()
    known = dim.select(F.lower(F.col(name_col)).alias("_k")).union(dim.select(F.col(id_col).cast("string").alias("_k")))
    known = bounded_broadcast(known.filter(F.col("_k").isNotNull()).distinct())
    by_name = values.join(known, F.lower(F.col("_v")) == F.col("_k"), "left_anti")
    by_id = by_name.join(known, F.col("_v") == F.col("_k"), "left_anti")
    return by_id.groupBy(F.lower(F.col("_v")).alias("_lower")).agg(F.min("_v").alias("_v")).select("_v")


def grow_dimension(
    df: DataFrame, col: str, dim: DataFrame, id_col: str = "id", name_col: str = "name_en"
) -> DataFrame:
    """The dimension plus one member per new staged value (``new_members``).

    New ids continue after the largest id, in code-point order of the new
    names; only ``name_col`` is set.  Numbering uses the parallel dense
    sequence, so even a large set of new names never meets in one task.
    """
    fresh = new_members(df, col, dim, id_col, name_col)
    top = dim.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0]
    numbered = assign_sequence(fresh, ["_v"], out="_id", start=int(top) + 1)
    others = [c for c in dim.columns if c not in (id_col, name_col)]
    new_rows = numbered.select(
        F.col("_id").cast(dim.schema[id_col].dataType).alias(id_col),
        *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in others],
        F.col("_v").alias(name_col),
    )
    return dim.unionByName(new_rows.select(*dim.columns))


def lookup_exact(df: DataFrame, col: str, dim: DataFrame, aliases: Sequence[str], out: str, id_col: str = "id") -> DataFrame:
    """Add ``out``: the lowest id with an alias equal to ``col`` ignoring case (spaces and accents matter).

    Text that equals no alias but is the decimal text of a member's id gives that id, as ``new_members`` adds no member for it.
    """
    names = alias_table(dim, aliases, F.lower, id_col)
    ids = dim.select(F.col(id_col).cast("string").alias("_alias"), F.col(id_col).alias("_id")).join(names, "_alias", "left_anti")
    table = bounded_broadcast(names.unionByName(ids))
    joined = df.join(table, F.lower(F.col(col)) == F.col("_alias"), "left")
    return joined.withColumn(out, F.col("_id").cast("int")).drop("_alias", "_id")


def contained_names(dim: DataFrame, aliases: Sequence[str], id_col: str = "id") -> DataFrame:
    """(id, name) for every non-NULL alias of the dimension, names in lower case."""
    names = dim.select(F.col(id_col).alias("id"), F.explode(F.array(*[F.col(a) for a in aliases])).alias("name"))
    return names.filter(F.col("name").isNotNull()).withColumn("name", F.lower("name"))


def contains_lookup_expr(value: Column, names: Sequence, prefer: str = "lowest") -> Column:
    """Expression: the id of the name contained in ``value``, ignoring case, out of a short list of (id, name).

    ``prefer='lowest'`` takes the lowest id among containing members;
    ``prefer='longest'`` the longest contained name, ties to the lowest id.
    """
    order = sorted(names, key=lambda r: (-len(r["name"]) if prefer == "longest" else 0, r["id"], r["name"]))
    return F.coalesce(F.lit(None), *[F.when(F.contains(F.lower(value), F.lit(r["name"])), F.lit(r["id"])) for r in order])


def contained_ids(values: DataFrame, names: DataFrame, prefer: str = "lowest") -> DataFrame:
    """(_v, _found) for the distinct texts ``_v`` that contain a name, for dimensions of any size.

    Each text is cut into its substrings of the lengths that names have, and
    these are joined with the names, so no text is compared with every name.
    """
    lengths = [r[0] for r in names.select(F.length("name")).distinct().collect()]
    starts = values.distinct().select("_v", F.explode(F.sequence(F.lit(1), F.length("_v"))).alias("_s"))
    pieces = starts.select("_v", F.explode(F.array(*[F.substring(F.lower("_v"), F.col("_s"), F.lit(n)) for n in lengths])).alias("name"))
    rank = F.struct(-F.length("name") if prefer == "longest" else F.lit(0), F.col("id"))
    return pieces.distinct().join(names, "name").groupBy("_v").agg(F.min_by("id", rank).alias("_found"))


def lookup_by_substring(
    df: DataFrame,
    col: str,
    dim: DataFrame,
    aliases: Sequence[str],
    out: str,
    prefer: str = "lowest",
    id_col: str = "id",
) -> DataFrame:
    """Add ``out``: digits pass through as the id; else the member whose name the text contains; blank gives NULL.

    A small dimension becomes one expression inside the scan; for a large one
    the distinct texts are resolved by a join.
    """
    v = F.col(col)
    names = contained_names(dim, aliases, id_col)
    short = names.limit(CONTAINS_ALIAS_LIMIT + 1).collect()
    if len(short) <= CONTAINS_ALIAS_LIMIT:
        found, drop = contains_lookup_expr(v, short, prefer), []
    else:
        texts = df.select(v.alias("_v")).filter((v != "") & ~is_key(v))
        df = df.join(contained_ids(texts, names, prefer), v == F.col("_v"), "left")
        found, drop = F.col("_found"), ["_v", "_found"]
    resolved = F.when(v.isNull() | (v == ""), F.lit(None)).when(is_key(v), key_to_int(v)).otherwise(found)
    return df.withColumn(out, resolved.cast("int")).drop(*drop)

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.sources.storage import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); root is the smallest node it reaches.

    Every round first ties each node's larger neighbours to its smallest one, then
    each node and its smaller neighbours to the smallest of them.  The links
    end up as one star around each root, after a number of rounds that grows with
    the logarithm of the nodes.  Each round is written to the shared folder, and
    only row counts and one checksum reach the driver.  Self-links and nulls are ignored.
    """
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    stars, mark = _write(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.where("a > b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        following, new_mark = _write(smaller.union(lowest.select("a", F.col("low").alias("b"))).distinct())
        if new_mark == mark:
            break
        stars, mark = following, new_mark
    roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _write(stars: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written and read back, and a mark that tells whether a round changed them."""
    stars = write_table(stars, "component_links")
    mark = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return stars, tuple(mark)

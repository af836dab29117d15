"""Connected components of a graph of links, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Links every node's (larger, or else smaller) neighbours to the smallest node around it."""
    around = links.union(links.select("b", "a")) if large else links
    least = around.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = around.join(least, F.col("a") == F.col("node"))
    moved = joined.where(F.col("b") > F.col("a") if large else F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved if large else moved.union(least.select("node", "least"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is called by its smallest node."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct().checkpoint()
    mark = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31)))).first()
        if state == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        mark = state
        links = _stars(_stars(links, large=True), large=False).checkpoint()

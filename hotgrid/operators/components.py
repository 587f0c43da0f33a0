"""Connected components of a table of links, for clusters of any kind."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.session import cut_lineage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of every node to the smallest node among it and them."""
    turned = links.union(links.select("b", "a")) if larger_only else links
    smallest = turned.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = turned.join(smallest, "a")
    near = tied.where("b > a") if larger_only else tied
    return near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for the nodes of the bigint links (a, b); root is a component's smallest node.

    Neighbours are tied to ever smaller nodes until every component is a star around its smallest one.
    The number of steps grows with the logarithm of the longest path, and none holds a whole component in one task.
    """
    state = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        ends = state.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(state.select("b", F.lit(0), F.lit(1)))
        if ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty():
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(state.select("b", "b").distinct())
        state = cut_lineage(_to_smallest(_to_smallest(state, True), False))

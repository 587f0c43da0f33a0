"""Ranking of scored cells: top-k, top-k per group and a distributed full ranking.

The sort order is total: score descending with NULL scores last, then x, y, z
ascending, so ranks are unique and reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.session import cut_lineage


def score_order(score: str = "g", ascending: bool = False, tie_break: Sequence[str] = ("x", "y", "z")) -> list[Column]:
    """Score (descending by default, NULLs last) followed by ascending tie-break columns."""
    s = F.col(score).asc_nulls_last() if ascending else F.col(score).desc_nulls_last()
    return [s, *(F.col(c).asc() for c in tie_break)]


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Planned as a per-partition top-k merged in one task (TakeOrderedAndProject),
    so at most k rows per partition ever leave their executor.
    """
    head = df.orderBy(*order).limit(k)
    # The numbering window sees at most k rows.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k within the group.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so a group never moves more than k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: list[Column], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Dense 1..n ranks over the whole frame without funnelling it through one task.

    The rows are range-partitioned on the sort key, numbered within each range,
    and each range's numbers are shifted by the sizes of the ranges before it.
    Only one row per range (the range sizes) is combined globally. The
    numbered ranges are checkpointed so both uses see the same partitioning.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_hg_part", F.spark_partition_id())
    local = Window.partitionBy("_hg_part").orderBy(*order)
    numbered = cut_lineage(ranged.withColumn("_hg_local", F.row_number().over(local)))
    sizes = numbered.groupBy("_hg_part").agg(F.count(F.lit(1)).alias("_hg_size"))
    # One row per range partition: the cumulative offset is computed over those rows only.
    offsets = sizes.withColumn(
        "_hg_offset",
        F.coalesce(
            F.sum("_hg_size").over(Window.orderBy("_hg_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_hg_part", "_hg_offset")
    ranked = numbered.join(F.broadcast(offsets), "_hg_part").withColumn(
        rank_col, (F.col("_hg_offset") + F.col("_hg_local")).cast("int")
    )
    return ranked.drop("_hg_part", "_hg_local", "_hg_offset")

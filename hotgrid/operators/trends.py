"""Trends in short series of scores, one series for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mann_kendall(series: DataFrame, keys: Sequence[str], time: str, value: str, high: float, critical: float = 1.96) -> DataFrame:
    """Mann-Kendall test of each key's values in order of time: keys, hot_days, s, trend, direction.

    hot_days counts values of at least ``high``. s is the number of later-and-higher pairs minus that of
    later-and-lower ones, and trend is s in standard deviations, corrected for ties and continuity. Missing values
    are equal to each other and below all others. A series is held as one array, so it suits a bounded number of times.
    """
    lowest = F.lit(float("-inf"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(time), F.coalesce(value, lowest).alias("v"))))
    arrays = series.groupBy(*keys).agg(ordered.alias("days")).select(*keys, F.col("days.v").alias("v"))

    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), lambda done, item: done + item)

    def later(now: Column, at: Column) -> Column:
        rest = F.slice("v", at + 2, F.size("v"))
        return total(F.transform(rest, lambda v: F.when(v > now, 1).when(v < now, -1).otherwise(0)))

    def spread(n: Column) -> Column:
        return n * (n - 1) * (2 * n + 5)

    ties = F.transform(F.array_distinct("v"), lambda own: spread(F.size(F.filter("v", lambda v: v == own))))
    scored = arrays.select(
        *keys,
        F.size(F.filter("v", lambda v: v >= high)).alias("hot_days"),
        total(F.transform("v", later)).alias("s"),
        ((spread(F.size("v")) - total(ties)) / 18).alias("variance"),
    )
    trend = F.when(F.col("s") == 0, 0.0).otherwise((F.col("s") - F.signum("s")) / F.sqrt("variance"))
    direction = F.when(F.col("trend") >= critical, "rising").when(F.col("trend") <= -critical, "falling").otherwise("steady")
    return scored.withColumn("trend", trend).select(*keys, "hot_days", "s", "trend", direction.alias("direction"))

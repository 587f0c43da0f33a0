"""Follow a list that is published anew on every date on which records arrive, and find what enters and leaves it.

Versions of the list are numbered from 1. Counts are summed up by cell over the versions, so late records count from their
own date on and nothing is counted twice. Work is bounded by occupied cells times dates, however many records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(arrived: DataFrame, on: str) -> DataFrame:
    """Number the dates of `arrived` in order: the date column and version. It has a row for each date only."""
    return arrived.select(on).distinct().withColumn("version", F.row_number().over(Window.orderBy(on)))


def published_counts(arrived: DataFrame, dates: DataFrame, on: str, cell: list[str]) -> DataFrame:
    """What each version counts in each cell: version, cell columns, n. `arrived` has n for each date and cell."""
    order = Window.partitionBy(*cell).orderBy("version")
    until = F.coalesce(F.lead("version").over(order) - 1, F.lit(dates.count()).cast("int"))
    # There are as many dates as days have passed at most, so they fit in every task.
    sums = arrived.join(F.broadcast(dates), on).select("version", *cell, F.sum("n").over(order).alias("n"), until.alias("until"))
    return sums.select(F.explode(F.sequence("version", "until")).alias("version"), *cell, "n")


def list_changes(lists: DataFrame, dates: DataFrame, on: str, cell: list[str]) -> DataFrame:
    """Members of only one of two successive versions: date, cell columns, change (entered or left), rank where it is listed.

    `lists` has version, the cell columns and rank. The first version is compared with an empty list.
    """
    order = Window.partitionBy(*cell).orderBy("version")
    version = F.col("version")
    around = lists.withColumns({"earlier": F.lag("version").over(order), "later": F.lead("version").over(order)})
    entered = F.when(F.coalesce(F.col("earlier") != version - 1, F.lit(True)), F.struct(version, F.lit("entered").alias("change")))
    left = F.when(F.coalesce(F.col("later") != version + 1, F.lit(True)), F.struct((version + 1).alias("version"), F.lit("left").alias("change")))
    changes = around.select(*cell, "rank", F.explode(F.array_compact(F.array(entered, left))).alias("event")).select("event.*", *cell, "rank")
    # What the last version lists has not left yet: no date has its number.
    return changes.join(F.broadcast(dates), "version").select(on, *cell, "change", "rank")

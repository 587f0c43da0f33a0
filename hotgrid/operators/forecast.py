"""Short-range forecasts of daily counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole weeks of history that a forecast averages, so that every weekday has the same share.
WEEKS = 3


def forecast_daily_counts(daily: DataFrame, as_of: date, days: int, weeks: int = WEEKS) -> DataFrame:
    """Forecast every place's daily count from ``as_of`` on: pickup_date, x, y, trips, predicted.

    ``daily`` has pickup_date, x, y and trips, a row for each day with any. A place gets its mean of the last whole
    weeks times the usual weight of the weekday over all places: single places have too few pickups to tell their own.
    Only days before ``as_of`` are learned from; trips is what came, for comparison. Places seen before get all days.
    """
    start = F.lit(as_of)
    history = daily.where(F.col("pickup_date") < start)
    recent = F.when(F.col("pickup_date") >= F.date_sub(start, 7 * weeks), F.col("trips")).otherwise(0)
    places = history.groupBy("x", "y").agg((F.sum(recent) / (7 * weeks)).alias("level"))
    # Seven rows at most.
    weekdays = history.groupBy(F.weekday("pickup_date").alias("weekday")).agg(F.sum(recent).alias("n"))
    total = F.expr("sum(n) OVER ()")
    weekdays = weekdays.select("weekday", F.when(total > 0, 7 * F.col("n") / total).otherwise(1.0).alias("weight"))
    ahead = F.explode(F.sequence(start, F.date_add(start, days - 1)))
    rows = places.select("x", "y", "level", ahead.alias("pickup_date")).withColumn("weekday", F.weekday("pickup_date"))
    predicted = F.col("level") * F.coalesce("weight", F.lit(0.0))
    return (
        rows.join(F.broadcast(weekdays), "weekday", "left")
        .join(daily, ["pickup_date", "x", "y"], "left")
        .select("pickup_date", "x", "y", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"), predicted.alias("predicted"))
    )

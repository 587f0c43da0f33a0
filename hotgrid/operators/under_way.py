"""How many intervals are under way at once, by place and hour.

Starts and ends are events of +1 and -1. They are first summed by place and second, so a place with a large share of all
trips is left with 3,600 rows an hour at most. Sums by hour tell how many are under way when an hour begins, and
running sums within each hour give its peak; no task holds a place's whole history of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def hourly_load(intervals: DataFrame, place: list[str]) -> DataFrame:
    """Peak and total seconds of the intervals under way: place columns, hour (number since 1970), peak, busy_seconds.

    `intervals` has the place columns, started and ended in whole seconds since 1970; an interval covers its start but not its end, and
    counts only if it ends later than it starts. There is a row for every hour in which any is under way.
    """
    start, end = F.col("started"), F.col("ended")
    # Every hour with an event also has one at its beginning, which changes nothing.
    changes = [(start, 1), (end, -1), (F.floor(start / HOUR) * HOUR, 0), (F.floor(end / HOUR) * HOUR, 0)]
    marks = F.array(*(F.struct(second.alias("second"), F.lit(change).alias("change")) for second, change in changes))
    moves = intervals.where("ended > started").select(*place, F.inline(marks))
    events = moves.groupBy(*place, "second").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("second") / HOUR))

    earlier = Window.partitionBy(*place).orderBy("hour")
    hours = events.groupBy(*place, "hour").agg(F.sum("change").alias("change"))
    hours = hours.withColumns({"left": F.sum("change").over(earlier), "next": F.lead("hour").over(earlier)})

    in_hour = Window.partitionBy(*place, "hour").orderBy("second")
    opened = events.join(hours.select(*place, "hour", (F.col("left") - F.col("change")).alias("open")), [*place, "hour"])
    load = F.col("open") + F.sum("change").over(in_hour)
    lasts = F.coalesce(F.lead("second").over(in_hour), (F.col("hour") + 1) * HOUR) - F.col("second")
    eventful = opened.select(*place, "hour", load.alias("load"), lasts.alias("lasts")).groupBy(*place, "hour")
    eventful = eventful.agg(F.max("load").alias("peak"), F.sum(F.col("load") * F.col("lasts")).alias("busy_seconds")).where("peak > 0")
    # In the hours between, the same ones stay under way.
    between = hours.where("left > 0 and next > hour + 1").select(
        *place, F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("left").alias("peak"), (F.col("left") * HOUR).alias("busy_seconds")
    )
    return eventful.union(between)

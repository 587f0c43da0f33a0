"""Join the trips of each driver or cab to shifts, split where it rests for long.

Trips are first summed by cab and second of departure, and what earlier days leave behind is carried over as one row a
day. So only the trips of one cab and day are ever sorted together, 86,400 rows at most, even if one id has most trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400


def shifts(trips: DataFrame, cab: str, pause: int) -> DataFrame:
    """One row per shift: cab, started, ended, trips, busy_seconds (with any trip under way, overlaps counted once).

    `trips` has the cab, started and ended in whole seconds, not ended before started. A shift begins where a trip
    starts more than `pause` seconds after the end of every trip that the cab started before.
    """
    started, ended = F.col("started"), F.col("ended")
    starts = trips.groupBy(cab, "started").agg(F.max("ended").alias("ended"), F.count("*").alias("trips")).withColumn("day", F.floor(started / DAY))
    past_days = Window.partitionBy(cab).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = starts.groupBy(cab, "day").agg(F.max("ended").alias("last")).select(cab, "day", F.max("last").over(past_days).alias("carried"))

    in_day = Window.partitionBy(cab, "day").orderBy("started")
    before = F.greatest("carried", F.max("ended").over(in_day.rowsBetween(Window.unboundedPreceding, -1)))
    known = starts.join(carried, [cab, "day"]).withColumn("before", before)
    opens = F.when(F.col("before").isNull() | (started - F.col("before") > pause), started)
    busy = F.greatest(ended - F.greatest(started, "before"), F.lit(0))
    parts = known.select(cab, "day", "ended", "trips", F.max(opens).over(in_day).alias("opened"), busy.alias("busy_seconds"))

    def total(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.max("ended").alias("ended"), F.sum("trips").alias("trips"), F.sum("busy_seconds").alias("busy_seconds"))

    # A part without an opening of its own goes on with the last shift of an earlier day.
    in_order = Window.partitionBy(cab).orderBy("day", F.col("opened").asc_nulls_first())
    joined = total(parts, cab, "day", "opened").withColumn("started", F.last("opened", ignorenulls=True).over(in_order))
    return total(joined, cab, "started")

"""Jobs that follow single cabs: their shifts, and the places that they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.rows import keep_where
from hotgrid.functions.text import parse_pickup_time
from hotgrid.functions.times import at_second, epoch_seconds
from hotgrid.operators import cells as C
from hotgrid.operators.presence import rolling_visitors
from hotgrid.operators.shifts import shifts
from hotgrid.sources.tables import load_table, read_trips


def cab_shifts(spark: SparkSession, tables_dir: str, pause_hours: int = 4) -> DataFrame:
    """Every cab's shifts with the time it was busy and idle: medallion, started, ended, trips, busy_seconds, idle_seconds.

    A pause of more than `pause_hours` splits shifts. Trips need a medallion and two usable times in order; copies count once.
    """
    times = [epoch_seconds(parse_pickup_time(F.col(f"{side}_time"))).alias(name) for side, name in (("pickup", "started"), ("dropoff", "ended"))]
    trips = load_table(spark, tables_dir, "trips").select("trip_id", "medallion", *times)
    usable = keep_where(trips, F.col("medallion").isNotNull() & (F.col("ended") >= F.col("started"))).dropDuplicates(["trip_id"])
    idle = F.col("ended") - F.col("started") - F.col("busy_seconds")
    return shifts(usable, "medallion", pause_hours * 3600).select(
        "medallion", at_second(F.col("started")).alias("started"), at_second(F.col("ended")).alias("ended"), "trips", "busy_seconds", idle.alias("idle_seconds")
    )


def cabs_by_week(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, days: int = 7) -> DataFrame:
    """Different cabs that pick up at each place of the grid in every rolling week, beside the week before.

    Returns x, y, week_end, cabs and previous_cabs, where either number is above 0, up to the last date with a pickup.
    """
    trips = read_trips(load_table(spark, tables_dir, "trips"), "medallion")
    visits = trips.select(C.cell_index(F.col("x"), grid.step).alias("x"), C.cell_index(F.col("y"), grid.step).alias("y"), "medallion", F.unix_date(F.to_date("ts")).alias("day"))
    inside = F.col("x").between(grid.x_lo, grid.x_hi) & F.col("y").between(grid.y_lo, grid.y_hi) & F.col("medallion").isNotNull()
    return rolling_visitors(keep_where(visits, inside), ["x", "y"], "medallion", days).select(
        "x", "y", F.date_from_unix_date("day").alias("week_end"), F.col("visitors").alias("cabs"), F.col("previous").alias("previous_cabs")
    )

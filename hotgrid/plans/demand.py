"""Jobs that help to place cabs: where pickups crowd together, how many to expect, and how many cabs are busy at once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.rows import keep_where
from hotgrid.functions.text import coordinate, parse_pickup_time, strip_parentheses
from hotgrid.functions.times import at_second, epoch_seconds
from hotgrid.operators import cells as C
from hotgrid.operators.forecast import forecast_daily_counts
from hotgrid.operators.outlines import inside_outlines, outlines
from hotgrid.operators.proximity import locations
from hotgrid.operators.stands import stands
from hotgrid.operators.under_way import hourly_load
from hotgrid.plans.cells import pickups
from hotgrid.session import cut_lineage
from hotgrid.sources.tables import load_table, pickup_xy

#: Whole units of outlines in a degree, and degrees beyond which no outline lies.
MILLIONTHS, FARTHEST = 1_000_000, 1000


def forecast_cell_demand(
    spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, as_of: date = date(2011, 1, 25), days: int = 7
) -> DataFrame:
    """Pickups to expect at each place of the grid on each of the next days, beside those that came."""
    dated = C.bin_cells(pickups(spark, tables_dir).withColumn("pickup_date", F.to_date("ts")), grid.step, grid.time_axis)
    daily = C.clip_cells(dated, grid).groupBy("pickup_date", "x", "y").agg(F.count("*").alias("trips"))
    return forecast_daily_counts(cut_lineage(daily), as_of, days)


def pickup_stands(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, radius: float = 0.001, share: int = 1000) -> DataFrame:
    """Locations with a thousandth of all pickups or more around them, joined to stands of any shape."""
    cell = C.cell_index(F.col("x"), grid.step), C.cell_index(F.col("y"), grid.step), C.day_index(F.col("ts"), grid.time_axis)
    inside = keep_where(pickups(spark, tables_dir), C.inside_grid(grid.bounds(), *cell))
    return stands(cut_lineage(locations(inside)), radius, share)


def cabs_needed(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Cabs busy at once at each place of the grid in each hour: x, y, hour, peak, busy_seconds.

    A trip belongs to the place where it starts. Both times must be usable, and the drop-off later than the pickup; copies count once.
    """
    x, y = pickup_xy(load_table(spark, tables_dir, "trips"))
    times = [epoch_seconds(parse_pickup_time(F.col(f"{side}_time"))).alias(name) for side, name in (("pickup", "started"), ("dropoff", "ended"))]
    trips = load_table(spark, tables_dir, "trips").select("trip_id", C.cell_index(x, grid.step).alias("x"), C.cell_index(y, grid.step).alias("y"), *times)
    usable = F.col("x").between(grid.x_lo, grid.x_hi) & F.col("y").between(grid.y_lo, grid.y_hi) & (F.col("ended") > F.col("started"))
    load = hourly_load(keep_where(trips, usable).dropDuplicates(["trip_id"]), ["x", "y"])
    return load.select("x", "y", at_second(F.col("hour") * 3600).alias("hour"), "peak", "busy_seconds")


def _millionths(value: Column) -> Column:
    return F.when(F.abs(value) <= FARTHEST, F.round(value * MILLIONTHS)).cast("bigint")


def stand_outlines(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """The outline of every pickup stand, its area in square degrees, and the trips that start and end inside.

    Corners are written as 'x y', counter-clockwise from the smallest. Edges belong to the outline; every trips row counts.
    """
    places = pickup_stands(spark, tables_dir, grid).select("stand_x", "stand_y", _millionths(F.col("x")).alias("px"), _millionths(F.col("y")).alias("py"))
    shapes = cut_lineage(outlines(places, ["stand_x", "stand_y"]))
    sides = []
    for side in ("pickup", "dropoff"):
        text = strip_parentheses(F.col(f"{side}_point"))
        px, py = (_millionths(coordinate(text, i)) for i in (0, 1))
        sides.append(F.struct(px.alias("px"), py.alias("py"), *(F.lit(int(side == other)).alias(f"{other}s") for other in ("pickup", "dropoff"))))
    ends = keep_where(load_table(spark, tables_dir, "trips").select(F.inline(F.array(*sides))), F.col("px").isNotNull() & F.col("py").isNotNull())
    located = ends.groupBy("px", "py").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    counts = inside_outlines(shapes, located).groupBy("stand_x", "stand_y").agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    corner = F.transform("outline", lambda c: F.format_string("%.6f %.6f", c["px"] / MILLIONTHS, c["py"] / MILLIONTHS))
    return shapes.join(counts, ["stand_x", "stand_y"], "left").select(
        "stand_x", "stand_y", F.array_join(corner, ", ").alias("outline"), (F.col("doubled_area") / (2.0 * MILLIONTHS**2)).alias("area"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("pickups", "dropoffs")),
    )

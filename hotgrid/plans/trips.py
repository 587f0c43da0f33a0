"""Trip record jobs: decoding, de-duplication, ingestion with quarantine and quality counts.

Trip records arrive at least once, so some rows are exact copies sharing a
trip_id. Pickup point text is ``(x,y)`` and pickup time text starts with
``YYYY-MM-DD HH:MM:SS``; rows whose point or time is unusable are dropped by
the readers and routed to a quarantine by the ingestion job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotgrid.functions.rows import keep_where
from hotgrid.functions.text import coordinate, parse_pickup_time, strip_parentheses
from hotgrid.operators import cells as C
from hotgrid.operators.nearby import latest_nearby
from hotgrid.operators.zones import zone_counts
from hotgrid.sources.sinks import output_root, write_parquet
from hotgrid.sources.store import rows_read, strip_edges, write_store
from hotgrid.sources.tables import decode_zones, load_table, pickup_days as days_of_pickups
from hotgrid.sources.tables import read_trips as decode_trips
from hotgrid.sources.tables import read_points, trip_outcome, with_pickup

TYPED_COLUMNS = [
    "trip_id",
    "medallion",
    "vendor",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "received_at",
]


def read_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pickups (trip_id, ts, x, y) of rows with a usable pickup point and time."""
    return decode_trips(load_table(spark, tables_dir, "trips"))


def pickup_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows with a usable pickup time: trip_id, ts, day_of_month, day_of_year."""
    return days_of_pickups(load_table(spark, tables_dir, "trips"))


def dedup_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per trip_id with all columns unchanged; replayed copies removed.

    Copies are identical, so any one may be kept. The aggregation removes
    copies map-side first, so replays of one trip never gather in one task.
    """
    return load_table(spark, tables_dir, "trips").dropDuplicates(["trip_id"])


def classify_trips(trips: DataFrame) -> DataFrame:
    """Every trips row with decoded ``pickup_ts, x, y`` and ``outcome`` (ok, bad_point, bad_time)."""
    decoded = with_pickup(trips)
    return decoded.withColumn("outcome", trip_outcome(decoded)).withColumnRenamed("ts", "pickup_ts")


def split_trips(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows with reason): every input row lands in exactly one."""
    classified = classify_trips(trips)
    typed = keep_where(classified, F.col("outcome") == "ok").select(*TYPED_COLUMNS, "pickup_ts", "x", "y")
    rejected = keep_where(classified, F.col("outcome") != "ok")
    quarantine = rejected.select(*trips.columns, F.col("outcome").alias("reason"))
    return typed, quarantine


def ingest_trips(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed pickup table and the quarantine (reason bad_point or bad_time).

    Both folders are overwritten, so a rerun after a stop replaces them rather
    than appending twice. Returns the typed table as written.
    """
    out_dir = out_dir or output_root(spark) + "/ingest_trips"
    typed, quarantine = split_trips(load_table(spark, tables_dir, "trips"))
    write_parquet(quarantine, out_dir + "/quarantine")
    return write_parquet(typed, out_dir + "/trips")


def trip_store(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, least_files: int = 256, rows_per_file: int = 2_000_000
) -> DataFrame:
    """Store all usable pickups by place, and show what a query for each zone reads: rectangle, matches, rows_read.

    The store has the columns of :func:`ingest_trips` and is overwritten. Repeated trips stay repeated; a zone text counts once, in any corner order.
    """
    typed, _ = split_trips(load_table(spark, tables_dir, "trips"))
    files, edges = strip_edges(read_trips(spark, tables_dir), least_files, rows_per_file)
    stored = write_store(typed, out_dir or output_root(spark) + "/trip_store", edges, files, "trip_id")
    zones = decode_zones(load_table(spark, tables_dir, "zones").select("rectangle").distinct())
    matches = zone_counts(zones, stored, per_line=False, include_empty=True).withColumnRenamed("count", "matches")
    read = rows_read(zones, stored, edges, "rectangle")
    return matches.join(read, "rectangle", "left").select("rectangle", "matches", F.coalesce("rows_read", F.lit(0)).alias("rows_read"))


def trip_quality_report(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Rows per validation outcome and grid position, with their share of all rows.

    Outcomes: bad_point, bad_time, zero (pickup at 0,0), outside (cell outside
    the grid) and inside.
    """
    classified = classify_trips(load_table(spark, tables_dir, "trips"))
    cx = C.cell_index(F.col("x"), grid.step)
    cy = C.cell_index(F.col("y"), grid.step)
    cz = C.day_index(F.col("pickup_ts"), grid.time_axis)
    outcome = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when((F.col("x") == 0) & (F.col("y") == 0), F.lit("zero"))
        .when(C.inside_grid(grid.bounds(), cx, cy, cz), F.lit("inside"))
        .otherwise(F.lit("outside"))
    )
    counts = classified.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per outcome (at most five), so the total is a window over five rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select("outcome", "rows", (F.col("rows") / total).alias("share"))


def trip_flows(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Trips from each place of the grid to each other one, with their median duration in seconds.

    Both points must be usable and lie in the grid. Durations count where both times are usable, negative ones
    too. Trips are first reduced to one row for each pair of places and duration, so that a busy pair stays small.
    """
    trips = load_table(spark, tables_dir, "trips")
    columns = []
    for side, end in (("pickup", "from"), ("dropoff", "to")):
        text = strip_parentheses(F.col(f"{side}_point"))
        columns += [C.cell_index(coordinate(text, i), grid.step).alias(f"{end}_{axis}") for i, axis in enumerate("xy")]
        columns.append(parse_pickup_time(F.col(f"{side}_time")).alias(f"{end}_ts"))
    places = [f"{end}_{axis}" for end in ("from", "to") for axis in "xy"]
    bounds = {"x": (grid.x_lo, grid.x_hi), "y": (grid.y_lo, grid.y_hi)}
    inside = reduce(lambda a, b: a & b, (F.col(place).between(*bounds[place[-1]]) for place in places))
    moved = keep_where(trips.select(*columns), inside)
    seconds = F.expr("CAST(CAST(to_ts - from_ts AS INTERVAL SECOND) AS BIGINT)")
    counts = moved.groupBy(*places, seconds.alias("seconds")).agg(F.count("*").alias("n"))
    return counts.groupBy(*places).agg(F.sum("n").alias("trips"), F.percentile("seconds", 0.5, F.col("n")).alias("median_seconds"))


def last_observation_nearby(spark: SparkSession, tables_dir: str, km: float = 1.0) -> DataFrame:
    """The latest site observation made within a kilometre before each trip's pickup, nulls where there is none.

    Returns trip_id, point_id, category, observed_at and distance_km, along a great circle. Copies of trips and sites count once.
    """
    pickups = decode_trips(load_table(spark, tables_dir, "trips")).dropDuplicates(["trip_id"]).withColumnRenamed("trip_id", "id")
    sites = read_points(load_table(spark, tables_dir, "points")).dropDuplicates(["point_id"])
    sites = sites.select(F.col("point_id").alias("event_id"), "observed_at", "category", "x", "y")
    seen = F.col("found")
    return latest_nearby(pickups, sites, km).select(
        F.col("id").alias("trip_id"), seen["event_id"].alias("point_id"), seen["category"].alias("category"), seen["observed_at"].alias("observed_at"),
        seen["distance_km"].alias("distance_km"),
    )

"""Run the zone and cell analyses on delimited text files, the form in which trip records are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators.ranking import rank_all
from hotgrid.plans.cells import HOT_K, hot_cells, write_hot_cells
from hotgrid.plans.zones import write_hot_zones
from hotgrid.session import cut_lineage
from hotgrid.sources.tables import read_delimited_text, read_trip_text, read_trips


def analyse_text_files(spark: SparkSession, trips_path: str, zones_path: str, out_dir: str) -> DataFrame:
    """Count pickups by zone and find the hottest cells, both from headerless text files.

    Trip lines are divided by semicolons, with the pickup time as second and the point as sixth field; zone lines by
    tabs, with the rectangle first. Each analysis overwrites its own CSV folder in ``out_dir``. Returns both results
    as analysis, position (from 1, in the order of the analysis), rectangle, count, x, y and z.
    """
    trips = read_trip_text(spark, trips_path)
    zones = write_hot_zones(read_delimited_text(spark, zones_path, "rectangle"), trips, f"{out_dir}/hot_zones")
    binned = C.clip_cells(C.bin_cells(read_trips(trips)), C.NYC)
    hottest = cut_lineage(hot_cells(C.gi_star(C.cell_counts(binned)), HOT_K))
    write_hot_cells(hottest, f"{out_dir}/hot_cells")
    no_cell = [F.lit(None).cast("int").alias(axis) for axis in C.CELL]
    no_zone = F.lit(None).cast("string").alias("rectangle"), F.lit(None).cast("bigint").alias("count")
    position = F.col("rank").cast("bigint").alias("position")
    by_zone = rank_all(zones, [F.col("rectangle").asc()]).select(F.lit("hotzoneanalysis").alias("analysis"), position, "rectangle", "count", *no_cell)
    return by_zone.union(hottest.select(F.lit("hotcellanalysis"), position, *no_zone, *C.CELL))

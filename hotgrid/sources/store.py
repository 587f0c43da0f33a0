"""Store located rows so that range queries skip most files.

Rows are cut into upright strips of about equally many rows, and each strip from bottom to top, the next one from top to
bottom, into files. So the files' bounds hardly overlap, however unevenly the rows lie, and Parquet's own statistics let
any later filter on x and y skip the files beside it.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.sources.sinks import write_parquet

#: Most strips. There are as many files in a strip as strips.
MOST_STRIPS = 1000


def _edges(quantiles: list[float] | None, strips: int) -> list[float]:
    inner = {quantiles[i * MOST_STRIPS // strips - 1] for i in range(1, strips)} if quantiles else set()
    return [-math.inf, *sorted(inner or {0.0}), math.inf]


def _quantiles() -> Column:
    return F.percentile_approx("x", F.array(*(F.lit(i / MOST_STRIPS) for i in range(1, MOST_STRIPS))), 10 * MOST_STRIPS)


def even_edges(rows: DataFrame, strips: int) -> list[float]:
    """The values of x that part the rows into about even strips, at most ``MOST_STRIPS``."""
    return _edges(rows.agg(_quantiles()).first()[0], strips)


def strip_edges(rows: DataFrame, least_files: int, rows_per_file: int) -> tuple[int, list[float]]:
    """How many files the rows need, and the values of x that part them into strips."""
    count, quantiles = rows.agg(F.count("*"), _quantiles()).first()
    files = max(least_files, math.ceil(count / rows_per_file))
    return files, _edges(quantiles, min(math.ceil(math.sqrt(files)), MOST_STRIPS))


def add_strips(rows: DataFrame, edges: list[float], **columns: str) -> DataFrame:
    """Add the strip's number, from 0, for each `new=old` pair of columns."""
    new, old = list(columns), list(columns.values())
    found = Bucketizer(splitsArray=[edges] * len(new), inputCols=old, outputCols=new).transform(rows)
    return found.withColumns({name: F.col(name).cast("int") for name in new})


def write_store(rows: DataFrame, path: str, edges: list[float], files: int, key: str) -> DataFrame:
    """Overwrite `path` with the rows in `files` files by place, and read them back. `key` parts rows of one place."""
    placed = add_strips(rows, edges, strip="x").withColumns({"turn": F.when(F.col("strip") % 2 == 0, F.col("y")).otherwise(-F.col("y")), "part": F.xxhash64(key)})
    return write_parquet(placed.repartitionByRange(files, "strip", "turn", "part").select(*rows.columns), path)


def file_bounds(stored: DataFrame) -> DataFrame:
    """The smallest rectangle around each file's rows: file, left, right, bottom, top, rows."""
    bounds = [F.min("x").alias("left"), F.max("x").alias("right"), F.min("y").alias("bottom"), F.max("y").alias("top")]
    return stored.select(F.col("_metadata.file_path").alias("file"), "x", "y").groupBy("file").agg(*bounds, F.count("*").alias("rows"))


def rows_read(areas: DataFrame, stored: DataFrame, edges: list[float], name: str) -> DataFrame:
    """Rows in all files whose bounds meet each area, edges included: name, rows_read. Areas that meet none are left out.

    `areas` has x_min, x_max, y_min and y_max. Areas meet files by strip, and each pair counts in the first strip that both have.
    """
    files = add_strips(file_bounds(stored), edges, file_from="left", file_to="right")
    wanted = add_strips(areas, edges, area_from="x_min", area_to="x_max")
    files = files.withColumn("strip", F.explode(F.sequence("file_from", "file_to")))
    wanted = wanted.withColumn("strip", F.explode(F.sequence("area_from", "area_to")))
    meets = "strip = greatest(file_from, area_from) and left <= x_max and right >= x_min and bottom <= y_max and top >= y_min"
    return wanted.join(files, "strip").where(meets).groupBy(name).agg(F.sum("rows").alias("rows_read"))


def read_range(spark: SparkSession, path: str, x: tuple[float, float], y: tuple[float, float]) -> DataFrame:
    """Stored rows with x and y between two values each, edges included. Files beside the range aren't decoded."""
    return spark.read.parquet(path).where(F.col("x").between(*x) & F.col("y").between(*y))

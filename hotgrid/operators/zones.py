"""Per-zone pickup counts.

Pickups are first reduced to one row per distinct location with its number of
rows (a map-side partial aggregation, so a pickup stand that holds a large
share of all trips becomes one row per task before any shuffle). Zone lines
are reduced to one row per distinct rectangle text with its number of lines.
A zone's count is its lines times the rows at the locations inside, which equals
the number of (zone line, pickup row) pairs. The rows are summed without building
pairs (:mod:`hotgrid.operators.area_sums`), so large and overlapping zones cost no more than small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.text import finite
from hotgrid.operators.area_sums import area_sums
from hotgrid.operators.joins import rectangle_bounds
from hotgrid.session import cut_lineage


def locations(pickups: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """One row per distinct (x, y[, extra keys]) with ``m`` = number of rows there."""
    keys = extra_keys or []
    return pickups.groupBy("x", "y", *keys).agg(F.count(F.lit(1)).alias("m"))


def zone_texts(zones: DataFrame) -> DataFrame:
    """One row per distinct rectangle text with its corners and ``lines`` = times listed."""
    return zones.groupBy("rectangle", "x1", "y1", "x2", "y2").agg(F.count(F.lit(1)).alias("lines"))


def zone_counts(
    zones: DataFrame,
    pickups: DataFrame,
    *,
    corners: str = "any",
    per_line: bool = True,
    extra_keys: list[str] | None = None,
    include_empty: bool = False,
) -> DataFrame:
    """Pickup count per distinct rectangle text (and per extra key, e.g. a date).

    ``zones`` carry ``rectangle, x1, y1, x2, y2``; ``pickups`` carry ``x, y``.
    With ``per_line`` a text listed k times gets k times its matches, as each
    (zone line, pickup row) pair counts; otherwise each text counts once.
    ``include_empty`` adds texts without matches with count 0 (not with
    extra keys).
    """
    keys = extra_keys or []
    if include_empty and keys:
        raise ValueError("include_empty needs no extra keys")
    texts = cut_lineage(zone_texts(zones).withColumn("area", F.monotonically_increasing_id()))
    locs = cut_lineage(locations(pickups, keys).where(finite(F.col("x")) & finite(F.col("y"))))
    totals = area_sums(rectangle_bounds(texts, ("x1", "y1", "x2", "y2"), corners), locs, keys)
    total = F.coalesce("total", F.lit(0))
    count = F.col("lines") * total if per_line else total
    return texts.join(totals, "area", "left" if include_empty else "inner").select("rectangle", *keys, count.cast("bigint").alias("count"))


def repeated_geometries(zones: DataFrame) -> DataFrame:
    """Normalised geometries held by two or more zone lines, with line and text counts."""
    return (
        zones.groupBy("x_min", "y_min", "x_max", "y_max")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("rectangle").alias("texts"))
        .where(F.col("lines") >= 2)
    )

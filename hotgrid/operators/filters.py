"""Range and distance filters over typed point columns.

Both filters are plain comparisons on DOUBLE columns, so Catalyst pushes a
bounding box down to the Parquet scan when the coordinates are stored typed.
The distance filter adds that padded box explicitly in front of the exact
test, which keeps the square root out of rows that cannot match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.text import finite


def rectangle_bounds(rect: Sequence[float], corners: str = "ordered") -> tuple[float, float, float, float] | None:
    """(x_min, y_min, x_max, y_max) of a query rectangle, or None when nothing can match.

    ``corners="ordered"`` takes the first corner as the minimum corner and
    matches nothing when it is not; ``"any"`` accepts either diagonal.
    """
    x1, y1, x2, y2 = (float(v) for v in rect)
    if corners == "any":
        return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)
    if corners != "ordered":
        raise ValueError(f"corners must be 'ordered' or 'any', not {corners!r}")
    if x1 > x2 or y1 > y2:
        return None
    return x1, y1, x2, y2


def inside(x: Column, y: Column, x_min, y_min, x_max, y_max) -> Column:
    """Edges-inclusive containment of (x, y) in a rectangle, no tolerance."""
    return (x >= x_min) & (x <= x_max) & (y >= y_min) & (y <= y_max)


def range_query(
    points: DataFrame, rect: Sequence[float], corners: str = "ordered", coords: tuple[str, str] = ("x", "y")
) -> DataFrame:
    """Rows whose point lies inside ``rect = (x1, y1, x2, y2)``, edges inclusive."""
    bounds = rectangle_bounds(rect, corners)
    if bounds is None:
        return points.where(F.lit(False))
    x, y = F.col(coords[0]), F.col(coords[1])
    return points.where(inside(x, y, *(F.lit(b) for b in bounds)))


def euclidean(dx: Column, dy: Column) -> Column:
    """sqrt(dx^2 + dy^2) in double precision: the distance every range and distance job compares."""
    return F.sqrt(dx * dx + dy * dy)


def distance_query(
    points: DataFrame,
    center: Sequence[float],
    d: float,
    coords: tuple[str, str] = ("x", "y"),
    distance_col: str | None = "distance",
) -> DataFrame:
    """Rows within Euclidean distance ``d`` of ``center`` (inclusive), with the distance.

    A negative ``d`` matches nothing. The bounding box in front of the exact
    test is padded so that rounding can never drop a qualifying row.
    """
    d = float(d)
    if d < 0:
        return points.where(F.lit(False)) if distance_col is None else points.where(F.lit(False)).withColumn(
            distance_col, F.lit(None).cast("double")
        )
    cx, cy = (float(v) for v in center)
    x, y = F.col(coords[0]), F.col(coords[1])
    pad = d * (1 + 1e-9) + 1e-9 * (abs(cx) + abs(cy) + 1.0)
    boxed = points.where(inside(x, y, F.lit(cx - pad), F.lit(cy - pad), F.lit(cx + pad), F.lit(cy + pad)))
    dist = euclidean(x - F.lit(cx), y - F.lit(cy))
    out = boxed.where(dist <= F.lit(d))
    return out if distance_col is None else out.withColumn(distance_col, dist)


def finite_coordinates(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with NULL, NaN or infinite values in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & finite(F.col(c))
    return df.where(cond)


def match_count(df: DataFrame) -> DataFrame:
    """One-row frame with the number of rows as ``count`` (BIGINT)."""
    return df.agg(F.count(F.lit(1)).alias("count"))

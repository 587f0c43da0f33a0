"""Spatial joins keyed on grid tiles.

Spark plans a join whose only condition is an inequality as a nested loop over
all pairs. These joins instead give every row an integer tile key and equi-join
on it, so Spark can use a shuffled hash, sort-merge or (when its runtime size
check allows) broadcast hash join, with partial skew splitting from adaptive
execution. The exact predicate runs after the equi-join on the few candidates
that share a tile (grid partitioning in the manner of Patel and DeWitt,
"Partition Based Spatial-Merge Join", SIGMOD 1996).

* Range join: a rectangle is expanded to every tile it touches, a point has one
  tile, so each (rectangle, point) pair meets exactly once. Rectangles much
  larger than the tile size go to coarser levels (tile size x16 per level), so
  one huge rectangle never expands into millions of rows.
* Distance join: the left row is expanded to the tiles its padded search box
  touches (at most 2 x 2 with the default tile size of twice the radius), the
  right row has one tile.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.text import finite
from hotgrid.operators.filters import euclidean

# Tile quotients are clamped to +-1e15 before flooring. Clamping is monotone, so
# a point inside a rectangle still falls inside the rectangle's tile range, and
# the BIGINT tile index can never overflow on wild coordinates.
TILE_LIMIT = 1e15
# Rectangles are levelled so that each spans at most about this many tiles per axis.
TILES_PER_AXIS = 14
LEVEL_FACTOR = 16.0
# Largest base tile, so that tile sizes stay finite.
LARGEST_TILE = 1e300
# Smallest tile edge used by distance joins (covers a radius of zero).
MIN_DISTANCE_TILE = 1e-6


def tile_index(value: Column, size: Column | float) -> Column:
    """BIGINT index of the tile of edge ``size`` holding ``value``."""
    size = size if isinstance(size, Column) else F.lit(float(size))
    q = value / size
    return F.floor(F.least(F.greatest(q, F.lit(-TILE_LIMIT)), F.lit(TILE_LIMIT)))


def _half_side() -> Column:
    """Half the longer side of a rectangle; unlike the whole side it is finite for any corners."""
    return F.greatest(F.col("_hg_xmax") / 2 - F.col("_hg_xmin") / 2, F.col("_hg_ymax") / 2 - F.col("_hg_ymin") / 2)


def _level(tile: float) -> Column:
    wanted = F.ceil(F.log(LEVEL_FACTOR, _half_side() / F.lit(tile * TILES_PER_AXIS / 2)))
    return F.greatest(F.lit(0), F.coalesce(wanted, F.lit(0))).cast("int")


def choose_tile(rects: DataFrame) -> float:
    """Base tile edge for a set of rectangles with bounds, from one aggregate.

    It is the approximate median rectangle side, which balances the number of
    tiles per rectangle against the number of points per tile.
    """
    row = rects.agg(F.percentile_approx(_half_side(), 0.5, 1000).alias("median"), F.max(_half_side()).alias("largest")).first()
    half = row["median"] or row["largest"] or 0.5
    return min(2.0 * half, LARGEST_TILE)


def rectangle_bounds(rects: DataFrame, rect_cols: Sequence[str], corners: str, names: Sequence[str] = ("x_min", "y_min", "x_max", "y_max")) -> DataFrame:
    """Rectangles that can hold a point, with their bounds in columns of the given names."""
    x1, y1, x2, y2 = (F.col(c) for c in rect_cols)
    ok = finite(x1) & finite(y1) & finite(x2) & finite(y2)
    if corners == "ordered":
        bounds = (x1, y1, x2, y2)
        ok = ok & (x1 <= x2) & (y1 <= y2)
    elif corners == "any":
        bounds = (F.least(x1, x2), F.least(y1, y2), F.greatest(x1, x2), F.greatest(y1, y2))
    else:
        raise ValueError(f"corners must be 'ordered' or 'any', not {corners!r}")
    return rects.where(ok).withColumns(dict(zip(names, bounds)))


def _level_size(tile: float, level: Column) -> Column:
    # 16**k is a power of two, so every level's edge is exact and both sides agree bit for bit.
    return F.lit(tile) * F.pow(F.lit(LEVEL_FACTOR), level)


def range_join(
    rects: DataFrame,
    points: DataFrame,
    *,
    corners: str = "ordered",
    rect_cols: Sequence[str] = ("x1", "y1", "x2", "y2"),
    point_cols: Sequence[str] = ("x", "y"),
    tile: float | None = None,
) -> DataFrame:
    """Every (rectangle row, point row) pair with the point inside the rectangle.

    Edges are inclusive. With ``corners="ordered"`` a rectangle whose first
    corner is not its minimum corner matches nothing; with ``"any"`` either
    diagonal works. Bag semantics: repeated rows on either side give repeated
    pairs. The output has all rectangle columns followed by all point columns,
    so their names must not clash.
    """
    r = rectangle_bounds(rects, rect_cols, corners, ("_hg_xmin", "_hg_ymin", "_hg_xmax", "_hg_ymax"))
    tile = float(tile or choose_tile(r))
    r = r.withColumn("_hg_level", _level(tile))
    # Points are copied only to levels that hold rectangles; there are a few hundred at most.
    levels = sorted(row[0] for row in r.select("_hg_level").distinct().collect()) or [0]
    size = _level_size(tile, F.col("_hg_level"))
    r = r.withColumn(
        "_hg_tx",
        F.explode(F.sequence(tile_index(F.col("_hg_xmin"), size), tile_index(F.col("_hg_xmax"), size))),
    ).withColumn(
        "_hg_ty",
        F.explode(F.sequence(tile_index(F.col("_hg_ymin"), size), tile_index(F.col("_hg_ymax"), size))),
    )

    px, py = (F.col(c) for c in point_cols)
    p = points.where(finite(px) & finite(py))
    p = p.withColumn("_hg_plevel", F.explode(F.array(*map(F.lit, levels))) if len(levels) > 1 else F.lit(levels[0]))
    psize = _level_size(tile, F.col("_hg_plevel"))
    p = p.withColumns({"_hg_px": tile_index(px, psize), "_hg_py": tile_index(py, psize)})

    joined = r.join(
        p,
        (r["_hg_level"] == p["_hg_plevel"]) & (r["_hg_tx"] == p["_hg_px"]) & (r["_hg_ty"] == p["_hg_py"]),
        "inner",
    )
    exact = (
        (px >= F.col("_hg_xmin")) & (px <= F.col("_hg_xmax")) & (py >= F.col("_hg_ymin")) & (py <= F.col("_hg_ymax"))
    )
    helper = [c for c in joined.columns if c.startswith("_hg_")]
    return joined.where(exact).drop(*helper)


def distance_tile(d: float) -> float:
    """Tile edge for radius ``d``: twice the radius, slightly enlarged, never zero."""
    return max(2.0 * d * (1.0 + 1e-6), MIN_DISTANCE_TILE)


def _search_pad(x: Column, d: Column) -> Column:
    # Pads the search box by a few rounding units of x and of the distance, so a pair that
    # passes the exact test always shares a tile, however large its coordinates.
    return d * F.lit(1.0 + 1e-9) + F.lit(1e-15) * F.abs(x)


def distance_join(
    left: DataFrame,
    right: DataFrame,
    d: float | Sequence[float],
    *,
    left_coords: Sequence[str] = ("x", "y"),
    right_coords: Sequence[str] = ("x", "y"),
    distance_col: str | None = "distance",
    radius_col: str | None = None,
) -> DataFrame:
    """Every (left row, right row) pair at Euclidean distance <= ``d`` (inclusive).

    ``sqrt(dx^2 + dy^2)`` is compared with ``d`` in double precision. A
    negative radius matches nothing. With a list of radii the join runs once per
    radius in a single plan (each radius has its own tile size) and
    ``radius_col`` names the column that tells them apart. Output: left
    columns, right columns, then the distance; names must not clash. The left
    side is the one expanded to up to four tiles, so pass the smaller side left.
    """
    radii = [float(d)] if isinstance(d, (int, float)) else [float(v) for v in d]
    radii = sorted({r for r in radii if r >= 0 and math.isfinite(r)})
    lx, ly = (F.col(c) for c in left_coords)
    rx, ry = (F.col(c) for c in right_coords)
    if not radii:
        out = left.join(right, F.lit(False), "inner")
        if distance_col:
            out = out.withColumn(distance_col, F.lit(None).cast("double"))
        if radius_col:
            out = out.withColumn(radius_col, F.lit(None).cast("double"))
        return out

    def by_radius(values):
        return F.explode(F.array(*[F.struct(F.lit(v).alias("d"), F.lit(distance_tile(v)).alias("t")) for v in values]))

    lsel = left.where(finite(lx) & finite(ly))
    lsel = lsel.withColumn("_hg_r", by_radius(radii)) if len(radii) > 1 else lsel.withColumn(
        "_hg_r", F.struct(F.lit(radii[0]).alias("d"), F.lit(distance_tile(radii[0])).alias("t"))
    )
    lsel = lsel.withColumns({"_hg_d": F.col("_hg_r.d"), "_hg_t": F.col("_hg_r.t")}).drop("_hg_r")
    pad_x, pad_y = _search_pad(lx, F.col("_hg_d")), _search_pad(ly, F.col("_hg_d"))
    lsel = lsel.withColumn(
        "_hg_tx", F.explode(F.sequence(tile_index(lx - pad_x, F.col("_hg_t")), tile_index(lx + pad_x, F.col("_hg_t"))))
    ).withColumn(
        "_hg_ty", F.explode(F.sequence(tile_index(ly - pad_y, F.col("_hg_t")), tile_index(ly + pad_y, F.col("_hg_t"))))
    )

    rsel = right.where(finite(rx) & finite(ry))
    if len(radii) > 1:
        rsel = rsel.withColumn("_hg_rr", by_radius(radii))
        rsel = rsel.withColumns({"_hg_rd": F.col("_hg_rr.d"), "_hg_rt": F.col("_hg_rr.t")}).drop("_hg_rr")
    else:
        rsel = rsel.withColumns({"_hg_rd": F.lit(radii[0]), "_hg_rt": F.lit(distance_tile(radii[0]))})
    rsel = rsel.withColumns({"_hg_rx": tile_index(rx, F.col("_hg_rt")), "_hg_ry": tile_index(ry, F.col("_hg_rt"))})

    cond = (lsel["_hg_tx"] == rsel["_hg_rx"]) & (lsel["_hg_ty"] == rsel["_hg_ry"])
    if len(radii) > 1:
        cond = cond & (lsel["_hg_d"] == rsel["_hg_rd"])
    joined = lsel.join(rsel, cond, "inner")
    dist = euclidean(lx - rx, ly - ry)
    joined = joined.where(dist <= F.col("_hg_d"))
    if distance_col:
        joined = joined.withColumn(distance_col, dist)
    if radius_col:
        joined = joined.withColumn(radius_col, F.col("_hg_d"))
    helper = [c for c in joined.columns if c.startswith("_hg_")]
    return joined.drop(*helper)


def prefixed(df: DataFrame, prefix: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Rename every column (or ``cols`` only) with a prefix, e.g. ``left_``."""
    names = set(cols) if cols is not None else set(df.columns)
    return df.select(*[F.col(c).alias(prefix + c) if c in names else F.col(c) for c in df.columns])

"""Space-time cells, their counts and the Getis-Ord Gi* statistic.

A pickup at (x, y) on a day is binned to the cell ``(floor(x/step),
floor(y/step), day)``. The cube of counts is sparse: one row per occupied cell.
Everything after binning works on at most one row per cell of the grid, so
its size is bounded by the grid, not by the number of trips; the trips are
reduced by one aggregation with map-side partial counts, which also collapses
hot pickup spots before the shuffle.

All functions take ``keys``: extra grouping columns (for example a grid id or a
month) so that many independent grids are scored in one plan. Grid bounds are
given as a :class:`Bounds` of columns, either literals from a :class:`Grid` or
columns carried alongside the keys.

The statistic, with n a cell's count, N the number of grid cells, W the weight
of a cell's 3 x 3 x 3 block and T the total count in that block::

    mean = sum(n) / N        S = sqrt(sum(n^2) / N - mean^2)
    G    = (T - mean * W) / (S * sqrt((N * W - W^2) / (N - 1)))

``weights="occupied"`` counts only occupied cells of the block in W;
``weights="grid"`` counts every grid cell of the block (27, 18, 12 or 8), as the
standard statistic (Ord and Getis 1995) does. Either way mean and S cover all N
cells, empty ones as zero.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.session import cut_lineage

CELL = ["x", "y", "z"]
OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def _round_half_away(q: float) -> int:
    return int(math.copysign(math.floor(abs(q) + 0.5), q))


@dataclass(frozen=True)
class Bounds:
    """Inclusive cell-index bounds and the cell count N, as columns."""

    x_lo: Column
    x_hi: Column
    y_lo: Column
    y_hi: Column
    z_lo: Column
    z_hi: Column
    cells: Column


@dataclass(frozen=True)
class Grid:
    """A space-time grid: inclusive integer cell bounds, cell edge and time axis."""

    x_lo: int
    x_hi: int
    y_lo: int
    y_hi: int
    z_lo: int
    z_hi: int
    step: float = 0.01
    time_axis: str = "day_of_month"

    @staticmethod
    def from_extent(x_min, x_max, y_min, y_max, step, time_axis, z_min, z_max) -> Grid:
        """Grid from degree bounds: cell indices run from round(min/step) to round(max/step)."""
        return Grid(
            _round_half_away(x_min / step),
            _round_half_away(x_max / step),
            _round_half_away(y_min / step),
            _round_half_away(y_max / step),
            int(z_min),
            int(z_max),
            float(step),
            time_axis,
        )

    @property
    def cells(self) -> int:
        return (self.x_hi - self.x_lo + 1) * (self.y_hi - self.y_lo + 1) * (self.z_hi - self.z_lo + 1)

    def bounds(self) -> Bounds:
        return Bounds(
            F.lit(self.x_lo),
            F.lit(self.x_hi),
            F.lit(self.y_lo),
            F.lit(self.y_hi),
            F.lit(self.z_lo),
            F.lit(self.z_hi),
            F.lit(self.cells).cast("bigint"),
        )


# The standard New York grid: -74.50..-73.70 x 40.50..40.90 degrees, 0.01 degree
# cells, days 1..31 of the month, so N = 81 x 41 x 31 = 102,951 cells.
NYC = Grid.from_extent(-74.50, -73.70, 40.50, 40.90, 0.01, "day_of_month", 1, 31)


def grid_table_bounds(grids: DataFrame) -> DataFrame:
    """Per-grid integer bounds and N from a grids table (x_min..z_max, step, time_axis)."""
    def idx(c):
        return F.round(F.col(c) / F.col("step")).cast("int")

    out = grids.select(
        "grid_id",
        "step",
        "time_axis",
        idx("x_min").alias("x_lo"),
        idx("x_max").alias("x_hi"),
        idx("y_min").alias("y_lo"),
        idx("y_max").alias("y_hi"),
        F.col("z_min").alias("z_lo"),
        F.col("z_max").alias("z_hi"),
    )
    cells = (
        (F.col("x_hi") - F.col("x_lo") + 1).cast("bigint")
        * (F.col("y_hi") - F.col("y_lo") + 1)
        * (F.col("z_hi") - F.col("z_lo") + 1)
    )
    return out.withColumn("cells", cells)


def column_bounds(prefix: str = "") -> Bounds:
    """Bounds read from columns ``<prefix>x_lo`` ... ``<prefix>cells``."""
    return Bounds(*(F.col(prefix + n) for n in ("x_lo", "x_hi", "y_lo", "y_hi", "z_lo", "z_hi", "cells")))


def day_index(ts: Column, time_axis: str | Column) -> Column:
    """Day of month or day of year of a timestamp, per the grid's time axis."""
    if isinstance(time_axis, str):
        if time_axis == "day_of_month":
            return F.dayofmonth(ts)
        if time_axis == "day_of_year":
            return F.dayofyear(ts)
        raise ValueError(f"time_axis must be day_of_month or day_of_year, not {time_axis!r}")
    return F.when(time_axis == "day_of_year", F.dayofyear(ts)).otherwise(F.dayofmonth(ts))


def cell_index(value: Column, step: float | Column) -> Column:
    """floor(value / step) in binary double arithmetic, as INT (NULL if out of INT range)."""
    step = step if isinstance(step, Column) else F.lit(float(step))
    return F.floor(value / step).try_cast("int")


def bin_cells(pickups: DataFrame, step: float | Column = NYC.step, time_axis: str | Column = NYC.time_axis) -> DataFrame:
    """Add cell indices ``x, y, z`` to pickups with DOUBLE ``x, y`` and a ``ts``.

    The coordinates are replaced by their cell indices; nothing is clipped.
    """
    return pickups.withColumns(
        {"x": cell_index(F.col("x"), step), "y": cell_index(F.col("y"), step), "z": day_index(F.col("ts"), time_axis)}
    )


def inside_grid(b: Bounds, x: Column | None = None, y: Column | None = None, z: Column | None = None) -> Column:
    x = F.col("x") if x is None else x
    y = F.col("y") if y is None else y
    z = F.col("z") if z is None else z
    return x.between(b.x_lo, b.x_hi) & y.between(b.y_lo, b.y_hi) & z.between(b.z_lo, b.z_hi)


def clip_cells(cells: DataFrame, bounds: Bounds | Grid = NYC) -> DataFrame:
    """Keep rows whose cell lies inside the grid; all bounds inclusive."""
    b = bounds.bounds() if isinstance(bounds, Grid) else bounds
    return cells.where(inside_grid(b))


def cell_counts(cells: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per occupied cell (per key): ``n`` = number of rows in it."""
    keys = keys or []
    return cells.groupBy(*keys, *CELL).agg(F.count(F.lit(1)).alias("n"))


def _moment_columns(keys: list[str]) -> list[Column]:
    # Expects columns total, sum_sq and cells (N) per key.
    cells = F.col("cells").cast("double")
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    mean = total.cast("double") / cells
    var = F.coalesce(F.col("sum_sq"), F.lit(0.0)) / cells - mean * mean
    return [
        *(F.col(k) for k in keys),
        F.col("cells").cast("bigint").alias("cells"),
        total.alias("total"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"),
    ]


def _sum_of_squares(n: Column) -> Column:
    # Exact 38-digit decimal sum, converted to DOUBLE once at the end.
    big = n.cast("decimal(38,0)")
    return F.sum(big * big).cast("double")


def grid_moments(counts: DataFrame, grid: Grid | DataFrame = None, keys: list[str] | None = None) -> DataFrame:
    """Mean and population deviation of n over all N grid cells, empty ones as 0.

    ``avg`` and ``stddev_pop`` would only see occupied cells. Sums stay 64-bit;
    n^2 is summed as DOUBLE and a slightly negative radicand is clamped to 0.
    ``grid`` is one :class:`Grid`, or a table with ``keys`` and ``cells`` giving
    N per key. With one grid and no clipped pickup the result is one row with
    total 0, mean 0 and sd 0.
    """
    keys = keys or []
    grid = NYC if grid is None else grid
    agg = counts.groupBy(*keys).agg(
        F.sum("n").alias("total"), _sum_of_squares(F.col("n")).alias("sum_sq")
    )
    if isinstance(grid, Grid):
        agg = agg.withColumn("cells", F.lit(grid.cells).cast("bigint"))
    else:
        agg = agg.join(grid.select(*keys, "cells"), keys, "inner")
    return agg.select(*_moment_columns(keys))


def _offsets() -> Column:
    return F.explode(
        F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz")) for dx, dy, dz in OFFSETS])
    )


def neighborhood_sums(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per occupied cell: n, w = occupied cells in its 3x3x3 block, t = their total count.

    Each cell sends its count to the 27 cells of its block and the targets are
    grouped, which is a single shuffle with map-side partial sums and no join.
    A flag on the zero offset keeps only occupied targets. No wrap on any axis.
    """
    keys = keys or []
    sent = counts.select(*keys, *CELL, "n", _offsets().alias("o")).select(
        *keys,
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
        F.col("n"),
        ((F.col("o.dx") == 0) & (F.col("o.dy") == 0) & (F.col("o.dz") == 0)).alias("own"),
    )
    summed = sent.groupBy(*keys, *CELL).agg(
        F.sum(F.when(F.col("own"), F.col("n"))).alias("self_n"),
        F.count(F.lit(1)).alias("w"),
        F.sum("n").alias("t"),
    )
    return summed.where(F.col("self_n").isNotNull()).select(
        *keys, *CELL, F.col("self_n").cast("bigint").alias("n"), F.col("w").cast("bigint"), F.col("t").cast("bigint")
    )


def block_sums(counts: DataFrame, bounds: Bounds, keys: list[str] | None = None) -> DataFrame:
    """Per grid cell with any occupied cell in its block: t = total count of the block."""
    keys = keys or []
    sent = counts.select(*keys, *CELL, "n", _offsets().alias("o")).select(
        *keys,
        (F.col("x") + F.col("o.dx")).alias("x"),
        (F.col("y") + F.col("o.dy")).alias("y"),
        (F.col("z") + F.col("o.dz")).alias("z"),
        F.col("n"),
    )
    return sent.where(inside_grid(bounds)).groupBy(*keys, *CELL).agg(F.sum("n").cast("bigint").alias("t"))


def grid_weight(b: Bounds) -> Column:
    """Grid cells in a cell's block: product over axes of 3 minus one per bound it sits on."""
    def axis(c: str, lo: Column, hi: Column) -> Column:
        return F.lit(3) - (F.col(c) == lo).cast("int") - (F.col(c) == hi).cast("int")

    return (axis("x", b.x_lo, b.x_hi) * axis("y", b.y_lo, b.y_hi) * axis("z", b.z_lo, b.z_hi)).cast("bigint")


def gi_score(t: Column, w: Column, cells: Column, mean: Column, sd: Column) -> Column:
    """Gi* in double precision; NULL where the denominator is zero or undefined."""
    n = cells.cast("double")
    wd = w.cast("double")
    spread = n * wd - wd * wd
    ok = (sd > 0) & (cells > 1) & (spread > 0)
    denominator = sd * F.sqrt(spread / (n - F.lit(1.0)))
    return F.when(ok, (t.cast("double") - mean * wd) / denominator)


def attach_moments(df: DataFrame, moments: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Join per-key moments (cells, mean, sd) onto per-cell rows."""
    keys = keys or []
    m = moments.select(*keys, "cells", "mean", "sd")
    if not keys:
        # A global aggregate has exactly one row, so broadcasting it is size-safe.
        return df.crossJoin(F.broadcast(m))
    return df.join(m, keys, "inner")


def gi_star(
    counts: DataFrame,
    grid: Grid | DataFrame = NYC,
    keys: list[str] | None = None,
    weights: str = "occupied",
) -> DataFrame:
    """Gi* of every occupied cell: keys, x, y, z, n, w, t, g (plus cells, mean, sd).

    ``counts`` are per-cell counts already clipped to the grid. ``grid`` is one
    :class:`Grid` or a per-key bounds table (see :func:`grid_table_bounds`).
    """
    keys = keys or []
    # The counts feed both the moments and the neighbourhood sums; checkpointing
    # them (at most one row per grid cell) keeps the trips from being scanned twice.
    counts = cut_lineage(counts)
    moments = grid_moments(counts, grid, keys)
    sums = neighborhood_sums(counts, keys)
    if weights == "grid":
        if isinstance(grid, Grid):
            sums = sums.withColumn("w", grid_weight(grid.bounds()))
        else:
            b = column_bounds("_hg_")
            per_key = grid.select(*keys, *(F.col(c).alias("_hg_" + c) for c in ("x_lo", "x_hi", "y_lo", "y_hi", "z_lo", "z_hi")))
            sums = sums.join(per_key, keys, "inner").withColumn("w", grid_weight(b))
            sums = sums.drop(*[c for c in sums.columns if c.startswith("_hg_")])
    elif weights != "occupied":
        raise ValueError(f"weights must be 'occupied' or 'grid', not {weights!r}")
    scored = attach_moments(sums, moments, keys)
    return scored.withColumn("g", gi_score(F.col("t"), F.col("w"), F.col("cells"), F.col("mean"), F.col("sd")))


def all_cells(bounds: Grid, spark) -> DataFrame:
    """Every cell of a grid as (x, y, z), generated by ``spark.range`` across partitions."""
    nx = bounds.x_hi - bounds.x_lo + 1
    ny = bounds.y_hi - bounds.y_lo + 1
    nz = bounds.z_hi - bounds.z_lo + 1
    total = nx * ny * nz
    parts = max(1, min(1024, total // 200_000 + 1))
    ids = spark.range(0, total, 1, parts)
    return ids.select(
        (F.lit(bounds.x_lo) + (F.col("id") / F.lit(ny * nz)).cast("bigint")).cast("int").alias("x"),
        (F.lit(bounds.y_lo) + (F.col("id") / F.lit(nz)).cast("bigint") % F.lit(ny)).cast("int").alias("y"),
        (F.lit(bounds.z_lo) + F.col("id") % F.lit(nz)).cast("int").alias("z"),
    )


def gi_star_all_cells(counts: DataFrame, grid: Grid = NYC) -> DataFrame:
    """Standard Gi* for every cell of the grid, empty cells included (x, y, z, n, g)."""
    spark = counts.sparkSession
    b = grid.bounds()
    counts = cut_lineage(counts)
    moments = grid_moments(counts, grid)
    cells = all_cells(grid, spark)
    t = block_sums(counts, b)
    full = cells.join(counts, CELL, "left").join(t, CELL, "left").select(
        *CELL,
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("t"), F.lit(0)).cast("bigint").alias("t"),
    )
    full = full.withColumn("w", grid_weight(b))
    scored = attach_moments(full, moments)
    return scored.select(
        *CELL, "n", gi_score(F.col("t"), F.col("w"), F.col("cells"), F.col("mean"), F.col("sd")).alias("g")
    )


def cell_neighbors(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Ordered pairs of occupied cells differing by at most 1 on every axis, (c, c) included."""
    keys = keys or []
    occupied = counts.select(*keys, *CELL)
    shifted = occupied.select(*keys, *CELL, _offsets().alias("o")).select(
        *keys,
        *CELL,
        (F.col("x") + F.col("o.dx")).alias("nx"),
        (F.col("y") + F.col("o.dy")).alias("ny"),
        (F.col("z") + F.col("o.dz")).alias("nz"),
    )
    other = occupied.select(*keys, F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("z").alias("nz"))
    return shifted.join(other, [*keys, "nx", "ny", "nz"], "inner").select(*keys, *CELL, "nx", "ny", "nz")

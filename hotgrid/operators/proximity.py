"""Pair counts for distance joins, exact and estimated.

Counting pairs never needs the pairs themselves at row level: points are first
reduced to distinct locations with a multiplicity ``m`` (a partial
aggregation), and each pair of close locations contributes ``m_a * m_b``. Exact
counts multiply whole blocks of locations (:mod:`hotgrid.operators.pair_tree`).

:func:`estimate_pair_count` needs less still: it bins locations into cells of
edge ``d / k`` and weights each pair of cells by the probability that two points
spread uniformly over them lie within ``d``. Its work depends on the number of
occupied cells and on ``k``, not on how many pairs exist.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.joins import distance_join, prefixed, tile_index
from hotgrid.operators.pair_tree import count_close_pairs
from hotgrid.session import cut_lineage


def locations(points: DataFrame) -> DataFrame:
    """Distinct (x, y) with ``m`` = number of rows there."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("m"))


def pair_count(points: DataFrame, d: float) -> DataFrame:
    """One-row frame ``count``: ordered row pairs within ``d`` (0 for a negative radius), at any radius exact."""
    placed = locations(points.select("x", "y")).withColumn("set", F.lit(""))
    counts = count_close_pairs(cut_lineage(placed), points.sparkSession.range(1).select(F.lit(float(d)).alias("d")))
    return counts.agg(F.coalesce(F.sum("pairs"), F.lit(0)).alias("count"))


def neighbor_counts(points: DataFrame, d: float, key: str = "point_id") -> DataFrame:
    """Per distinct ``key``: rows of ``points`` within ``d`` of it, itself included.

    Rows sharing a key are copies at the same location, so the count is taken
    per location and joined back to the keys.
    """
    locs = cut_lineage(locations(points))
    a = prefixed(locs.select("x", "y"), "a_")
    b = prefixed(locs, "b_")
    joined = distance_join(a, b, d, left_coords=("a_x", "a_y"), right_coords=("b_x", "b_y"), distance_col=None)
    per_location = joined.groupBy("a_x", "a_y").agg(F.sum("b_m").cast("bigint").alias("neighbors"))
    keys = points.select(key, "x", "y").dropDuplicates([key])
    return keys.join(
        per_location.withColumnRenamed("a_x", "x").withColumnRenamed("a_y", "y"), ["x", "y"], "left"
    ).select(key, F.coalesce(F.col("neighbors"), F.lit(0)).cast("bigint").alias("neighbors"))


def cell_pair_weights(k: int, samples: int = 400) -> list[tuple[int, int, float]]:
    """(dx, dy, w): probability that points uniform in two unit cells offset by (dx, dy) lie within k.

    Each coordinate difference of two uniform points in unit cells is the
    offset plus a triangular variable on [-1, 1]; the weight integrates the
    product of the two triangular densities over the disc of radius k with a
    midpoint rule. Depends only on k, so it is a small parameter table.
    """
    u = (np.arange(samples) + 0.5) / samples * 2.0 - 1.0
    tri = (1.0 - np.abs(u)) * (2.0 / samples)
    wx, wy = np.meshgrid(tri, tri, indexing="ij")
    weight = wx * wy
    reach = k + 2
    out = []
    for dx in range(-reach, reach + 1):
        for dy in range(-reach, reach + 1):
            nearest = math.hypot(max(abs(dx) - 1, 0), max(abs(dy) - 1, 0))
            if nearest > k:
                continue
            farthest = math.hypot(abs(dx) + 1, abs(dy) + 1)
            if farthest <= k:
                out.append((dx, dy, 1.0))
                continue
            gx, gy = np.meshgrid(dx + u, dy + u, indexing="ij")
            inside = (gx * gx + gy * gy) <= k * k
            w = float((weight * inside).sum() / weight.sum())
            if w > 0:
                out.append((dx, dy, w))
    return out


def estimate_pair_count(points: DataFrame, d: float, k: int = 4) -> DataFrame:
    """One-row frame ``pairs`` (DOUBLE): estimated ordered row pairs within ``d``.

    Pairs of rows in the same cell or in cells wholly within ``d`` of each other
    are counted exactly; only pairs of cells that straddle the distance ``d``
    are weighted by the uniform-spread probability.
    """
    if d < 0:
        return points.sparkSession.range(1).select(F.lit(0.0).alias("pairs"))
    size = d / k if d > 0 else 1e-9
    cells = points.groupBy(
        tile_index(F.col("x"), size).alias("cx"), tile_index(F.col("y"), size).alias("cy")
    ).agg(F.count(F.lit(1)).alias("m"))
    if d == 0:
        exact = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("m"))
        return exact.agg(F.coalesce(F.sum(F.col("m") * F.col("m")), F.lit(0)).cast("double").alias("pairs"))
    offsets = F.explode(
        F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(w).alias("w")) for dx, dy, w in cell_pair_weights(k)])
    )
    sent = cells.select("cx", "cy", "m", offsets.alias("o")).select(
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("m") * F.col("o.w")).alias("mw"),
    )
    # Sum what each cell receives before meeting the cell itself, so the join sees one row per cell.
    received = sent.groupBy("cx", "cy").agg(F.sum("mw").alias("mw"))
    joined = received.join(cells, ["cx", "cy"], "inner")
    return joined.agg(F.coalesce(F.sum(F.col("mw") * F.col("m")), F.lit(0.0)).alias("pairs"))

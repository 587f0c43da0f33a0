"""Joins, estimates and written text with values at the edge of what is valid."""

from __future__ import annotations

import math

from hotgrid.operators.joins import distance_join, range_join
from hotgrid.operators.proximity import estimate_pair_count
from hotgrid.sources.sinks import write_csv

POINTS = [(0, 0.0, 0.0), (1, 1e9, 1.0), (2, 1e12, -1e12), (3, 1e18, 1e18), (4, -1e308, 1e308), (5, 1e9 + 0.0005, 1.0), (6, 0.5, 0.5)]


def test_range_join_with_rectangles_of_any_size(spark):
    sizes = [0.01, 1.0, 1e9, 1e12, 1e18, 1e308]
    rects = spark.createDataFrame([(i, -s, -s, s, s) for i, s in enumerate(sizes)], "r int, x1 double, y1 double, x2 double, y2 double")
    points = spark.createDataFrame(POINTS, "p int, px double, py double")
    found = {(row.r, row.p) for row in range_join(rects, points, point_cols=("px", "py")).collect()}
    assert found == {(i, p) for i, s in enumerate(sizes) for p, x, y in POINTS if abs(x) <= s and abs(y) <= s}


def test_distance_join_and_estimate_with_far_points(spark):
    left = spark.createDataFrame(POINTS, "a int, ax double, ay double")
    right = spark.createDataFrame(POINTS, "b int, bx double, by double")
    for d in (0.001, 1.0, 1e10):
        found = {(row.a, row.b) for row in distance_join(left, right, d, left_coords=("ax", "ay"), right_coords=("bx", "by")).collect()}
        assert found == {(a, b) for a, x, y in POINTS for b, u, v in POINTS if math.hypot(x - u, y - v) <= d}
    assert estimate_pair_count(right.selectExpr("bx x", "by y"), 0.001).first().pairs >= len(POINTS)


def test_written_text_keeps_its_blanks(spark, out_dir):
    rows = [(" 0,0,2,2", 1), ("0,0,2,2 ", 2), ("0,0,2,2", 3)]
    assert sorted(map(tuple, write_csv(spark.createDataFrame(rows, "t string, n int"), out_dir).collect())) == sorted(rows)

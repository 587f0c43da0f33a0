"""Small made-up cases for the filters, joins and Gi* operators, and tiled-join properties."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators.filters import distance_query, range_query
from hotgrid.operators.joins import distance_join, prefixed, range_join
from hotgrid.operators.proximity import cell_pair_weights, estimate_pair_count, neighbor_counts, pair_count
from hotgrid.operators.ranking import rank_all, score_order, top_k
from hotgrid.operators.regions import connected_regions
from hotgrid.operators.zones import zone_counts


def points_df(spark, coords):
    return spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(coords)], "id bigint, x double, y double")


def test_range_edges_inclusive_no_tolerance(spark):
    pts = points_df(spark, [(0, 0), (2, 1), (1, 1), (2.000001, 1)])
    assert sorted(r["id"] for r in range_query(pts, (0, 0, 2, 2)).collect()) == [0, 1, 2]


def test_corner_orders(spark):
    pts = points_df(spark, [(1, 1)])
    rects = [(0, 0, 2, 2), (2, 2, 0, 0), (0, 2, 2, 0), (2, 0, 0, 2)]
    ordered = [range_query(pts, r, corners="ordered").count() for r in rects]
    anyway = [range_query(pts, r, corners="any").count() for r in rects]
    assert ordered == [1, 0, 0, 0] and anyway == [1, 1, 1, 1]


def test_distance_inclusive(spark):
    pts = points_df(spark, [(3, 4)])
    assert distance_query(pts, (0, 0), 5).count() == 1
    assert distance_query(pts, (0, 0), 4.999999).count() == 0
    assert distance_query(pts, (0, 0), -1).count() == 0


def self_pairs(spark, coords, d):
    p = points_df(spark, coords)
    return distance_join(prefixed(p, "a_"), prefixed(p, "b_"), d, left_coords=("a_x", "a_y"), right_coords=("b_x", "b_y"))


def test_self_join_counts_both_orders_and_self(spark):
    coords = [(0, 0), (0, 0), (3, 4)]
    assert self_pairs(spark, coords, 5).count() == 9
    assert self_pairs(spark, coords, 0).count() == 5
    assert self_pairs(spark, coords, -1).count() == 0


def test_tile_rounding_keeps_pairs(spark):
    assert self_pairs(spark, [(-1e-20, 0), (1, 0)], 1).count() == 4


def test_zone_counts_repeat_lines_and_text_identity(spark):
    zones = spark.createDataFrame(
        [("0,0,2,2", 0.0, 0.0, 2.0, 2.0), ("0,0,2,2", 0.0, 0.0, 2.0, 2.0), ("5,5,6,6", 5.0, 5.0, 6.0, 6.0)],
        "rectangle string, x1 double, y1 double, x2 double, y2 double",
    )
    pts = points_df(spark, [(1, 1), (2, 2)])
    assert [tuple(r) for r in zone_counts(zones, pts).collect()] == [("0,0,2,2", 4)]
    with_empty = sorted(tuple(r) for r in zone_counts(zones, pts, include_empty=True).collect())
    assert with_empty == [("0,0,2,2", 4), ("5,5,6,6", 0)]
    twins = spark.createDataFrame(
        [("0,0,2,2", 0.0, 0.0, 2.0, 2.0), ("0.0,0,2,2", 0.0, 0.0, 2.0, 2.0)],
        "rectangle string, x1 double, y1 double, x2 double, y2 double",
    )
    assert sorted(tuple(r) for r in zone_counts(twins, points_df(spark, [(1, 1)])).collect()) == [
        ("0,0,2,2", 1),
        ("0.0,0,2,2", 1),
    ]


def test_binning_uses_double_division(spark):
    df = spark.createDataFrame([(-73.985, 40.51)], "x double, y double").withColumn(
        "ts", F.lit("2009-01-15 12:30:00").cast("timestamp_ntz")
    )
    row = C.bin_cells(df).first()
    assert (row["x"], row["y"], row["z"]) == (-7399, 4050, 15)


def test_clip_is_on_cell_indices(spark):
    df = spark.createDataFrame([(x, 40.755) for x in (-74.505, -74.3, -73.695, -73.685)], "x double, y double")
    df = df.withColumn("ts", F.lit("2009-01-15 12:30:00").cast("timestamp_ntz"))
    kept = sorted(r["x"] for r in C.clip_cells(C.bin_cells(df)).collect())
    assert kept == [-7430, -7370]


WORKED_GRID = C.Grid(0, 3, 0, 3, 1, 3)
WORKED_COUNTS = [((3, 3, 3), 5), ((2, 1, 2), 2), ((1, 1, 2), 4), ((0, 0, 1), 1)]


def worked_counts(spark):
    return spark.createDataFrame([(x, y, z, n) for (x, y, z), n in WORKED_COUNTS], "x int, y int, z int, n bigint")


def test_gi_star_worked_case(spark):
    got = {(r["x"], r["y"], r["z"]): r["g"] for r in C.gi_star(worked_counts(spark), WORKED_GRID).collect()}
    expected = {(3, 3, 3): 5.018570, (2, 1, 2): 4.153403, (1, 1, 2): 3.896265, (0, 0, 1): 3.398239}
    for cell, g in expected.items():
        assert got[cell] == pytest.approx(g, abs=1e-6)
    grid_w = {(r["x"], r["y"], r["z"]): (r["w"], r["g"]) for r in C.gi_star(worked_counts(spark), WORKED_GRID, weights="grid").collect()}
    assert grid_w[(3, 3, 3)][0] == 8 and grid_w[(2, 1, 2)][0] == 27
    assert grid_w[(3, 3, 3)][1] == pytest.approx(1.214735, abs=1e-6)
    assert grid_w[(0, 0, 1)][1] == pytest.approx(1.214735, abs=1e-6)
    assert grid_w[(2, 1, 2)][1] == pytest.approx(-0.228142, abs=1e-6)


def test_gi_star_undefined_scores_are_null(spark):
    grid = C.Grid(0, 1, 0, 0, 1, 1)
    counts = spark.createDataFrame([(0, 0, 1, 3), (1, 0, 1, 3)], "x int, y int, z int, n bigint")
    assert [r["g"] for r in C.gi_star(counts, grid).collect()] == [None, None]


def test_grid_moments_empty_input(spark):
    empty = spark.createDataFrame([], "x int, y int, z int, n bigint")
    row = C.grid_moments(empty, C.NYC).first()
    assert (row["cells"], row["total"], row["mean"], row["sd"]) == (102951, 0, 0.0, 0.0)


def test_all_cells_covers_grid(spark):
    scored = C.gi_star_all_cells(worked_counts(spark), WORKED_GRID)
    assert scored.count() == WORKED_GRID.cells
    assert scored.where("n > 0").count() == 4


def test_ranking_full_and_top(spark):
    rows = [(i % 7, i // 7, 1, float(i % 5) if i % 11 else None) for i in range(60)]
    df = spark.createDataFrame(rows, "x int, y int, z int, g double")
    ranked = sorted((r["rank"], r["x"], r["y"], r["z"]) for r in rank_all(df, score_order(), partitions=4).collect())
    expected = sorted(rows, key=lambda r: (r[3] is None, -(r[3] or 0), r[0], r[1], r[2]))
    assert [r[1:] for r in ranked] == [r[:3] for r in expected]
    assert [r[0] for r in ranked] == list(range(1, 61))
    top = [(r["rank"], r["x"], r["y"]) for r in top_k(df, 5, score_order()).orderBy("rank").collect()]
    assert top == [(i + 1, e[0], e[1]) for i, e in enumerate(expected[:5])]


def test_regions_follow_chains(spark):
    cells = [(0, 0, 1), (1, 1, 2), (2, 2, 3), (10, 10, 10), (10, 10, 11), (5, 5, 1), (5, 5, 31)]
    df = spark.createDataFrame(cells, "x int, y int, z int")
    got = {(r["x"], r["y"], r["z"]): (r["region_x"], r["region_y"], r["region_z"], r["cells"]) for r in connected_regions(df).collect()}
    assert got[(2, 2, 3)] == (0, 0, 1, 3)
    assert got[(10, 10, 11)] == (10, 10, 10, 2)
    assert got[(5, 5, 31)] == (5, 5, 31, 1)


@pytest.mark.parametrize("tile", [None, 0.05, 0.3])
def test_range_join_equals_all_pairs(spark, tile):
    rng = random.Random(7)
    rects = []
    for i in range(60):
        x, y = rng.uniform(0, 1), rng.uniform(0, 1)
        w, h = rng.choice([0.0, 0.01, 0.2, 0.9]), rng.uniform(0, 0.3)
        corners = rng.choice([(x, y, x + w, y + h), (x + w, y + h, x, y), (x, y + h, x + w, y)])
        rects.append((i, *corners))
    pts = [(j, round(rng.uniform(0, 1.2), 2), round(rng.uniform(0, 1.2), 2)) for j in range(400)]
    r = spark.createDataFrame(rects, "rid int, x1 double, y1 double, x2 double, y2 double")
    p = spark.createDataFrame(pts, "pid int, px double, py double")
    for corners in ("ordered", "any"):
        got = sorted(
            (row["rid"], row["pid"])
            for row in range_join(r, p, corners=corners, point_cols=("px", "py"), tile=tile).collect()
        )
        want = []
        for rid, x1, y1, x2, y2 in rects:
            if corners == "ordered":
                lo_x, hi_x, lo_y, hi_y = x1, x2, y1, y2
            else:
                lo_x, hi_x, lo_y, hi_y = min(x1, x2), max(x1, x2), min(y1, y2), max(y1, y2)
            want += [(rid, pid) for pid, px, py in pts if lo_x <= px <= hi_x and lo_y <= py <= hi_y]
        assert got == sorted(want)


def test_distance_join_equals_all_pairs_without_broadcast(spark):
    rng = random.Random(3)
    coords = [(round(rng.gauss(0, 0.01), 4), round(rng.gauss(0, 0.01), 4)) for _ in range(300)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = self_pairs(spark, coords, 0.002).count()
        plan = self_pairs(spark, coords, 0.002)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    want = sum(1 for a in coords for b in coords if math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) <= 0.002)
    assert got == want
    assert "NestedLoop" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_pair_counts_and_neighbors(spark):
    coords = [(0, 0), (0, 0), (0.0005, 0), (5, 5)]
    p = points_df(spark, coords).withColumn("point_id", F.col("id"))
    assert pair_count(p, 0.001).first()["count"] == 10
    got = {r["point_id"]: r["neighbors"] for r in neighbor_counts(p, 0.001).collect()}
    assert got == {0: 3, 1: 3, 2: 3, 3: 1}


def test_pair_estimate_is_close(spark):
    rng = random.Random(11)
    coords = []
    for _ in range(30):
        cx, cy = rng.uniform(0, 5), rng.uniform(0, 5)
        coords += [(cx + rng.gauss(0, 0.03), cy + rng.gauss(0, 0.03)) for _ in range(40)]
    p = points_df(spark, coords)
    exact = pair_count(p, 0.05).first()["count"]
    estimate = estimate_pair_count(p, 0.05).first()["pairs"]
    assert abs(estimate - exact) / exact < 0.05


def test_cell_pair_weights_symmetric_and_bounded():
    w = {(dx, dy): v for dx, dy, v in cell_pair_weights(4)}
    assert w[(0, 0)] == 1.0
    assert all(0 < v <= 1 for v in w.values())
    assert all(abs(w[(dx, dy)] - w[(-dx, -dy)]) < 1e-12 for dx, dy in w)

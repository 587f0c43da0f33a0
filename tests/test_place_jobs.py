"""Outlines, loads, nearby events and significant cells against plain Python on small made-up places."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime, timedelta

from made_tables import listed, save
from pyspark.sql import functions as F

from hotgrid.operators import nearby
from hotgrid.operators.nearby import latest_nearby
from hotgrid.operators.outlines import corners as corners_of, inside_outlines, outlines, slices
from hotgrid.operators.under_way import hourly_load
from hotgrid.plans import cells, demand


def apart(a, b):
    (x1, y1), (x2, y2) = ([math.radians(v) for v in place] for place in (a, b))
    return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2)))


def test_latest_event_anywhere_on_the_sphere(spark):
    draw = random.Random(6)
    start = datetime(2011, 3, 27)
    homes = [(180.0, 0.0), (-180.0, 60.0), (12.0, 89.9), (0.0, 90.0), (-7.0, -89.99), (30.0, 45.0), (5.0, 89.975)]

    def near(home):
        x, y = home
        return (x + draw.uniform(-180, 180) if abs(y) > 89 else x + draw.uniform(-0.02, 0.02)), y + draw.uniform(-0.01, 0.01)

    rows = [(i, start + timedelta(minutes=draw.randint(0, 60 * 24 * 400)), *near(draw.choice(homes))) for i in range(600)]
    events = [(i, start + timedelta(hours=draw.randint(-900, 9000)), *near(draw.choice(homes))) for i in range(400)]
    rows += [(1000, start, 0.0, 91.0), (1001, start - timedelta(days=9999), 30.0, 45.0)]
    got = latest_nearby(
        spark.createDataFrame(rows, "id long, ts timestamp_ntz, x double, y double"), spark.createDataFrame(events, "event_id long, observed_at timestamp_ntz, x double, y double"), 1.0
    )
    found = {r["id"]: r["found"] and (r["found"]["event_id"], round(r["found"]["distance_km"], 6)) for r in got.collect()}
    expected = {}
    for name, ts, x, y in rows:
        close = [(seen, -e, round(apart((x, y), (u, v)), 6)) for e, seen, u, v in events if seen <= ts and abs(y) <= 90 and abs(v) <= 90 and apart((x, y), (u, v)) <= 1]
        expected[name] = (-max(close)[1], max(close)[2]) if close else None
    assert found == expected and sum(f is not None for f in found.values()) > 100
    assert latest_nearby(got.drop("found"), spark.createDataFrame(events, "event_id long, observed_at timestamp_ntz, x double, y double").where("false"), 1.0).where("found is null").count() == len(rows)


def test_only_events_near_rows_are_kept(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(nearby, "cut_lineage", lambda frame: stored.append(frame.localCheckpoint()) or stored[-1])
    start = datetime(2011, 1, 5)
    events = [(i, start - timedelta(days=i), 30.0 + i, 45.0) for i in range(50)] + [(99, start + timedelta(1), 30.0, 45.0)]
    got = latest_nearby(
        spark.createDataFrame([(1, start, 30.0, 45.0)], "id long, ts timestamp_ntz, x double, y double"),
        spark.createDataFrame(events, "event_id long, observed_at timestamp_ntz, x double, y double"), 1.0,
    )
    assert [r["found"]["event_id"] for r in got.collect()] == [0]
    assert max(frame.count() for frame in stored) == 1


def test_load_of_every_hour(spark):
    draw = random.Random(8)
    spans = [(draw.randint(0, 9) * 1800, draw.choice([0, 60, 1800, 3600, 7200, 40_000])) for _ in range(60)] + [(-5000, 3000), (500_000, 1), (0, -5)]
    rows = [(draw.choice("ab"), begin, begin + length) for begin, length in spans]
    load = Counter((place, second) for place, begin, end in rows for second in range(begin, end))
    expected = {}
    for (place, second), n in load.items():
        peak, busy = expected.get((place, second // 3600), (0, 0))
        expected[place, second // 3600] = max(peak, n), busy + n
    got = hourly_load(spark.createDataFrame(rows, "place string, started long, ended long"), ["place"])
    assert {(r["place"], r["hour"]): (r["peak"], r["busy_seconds"]) for r in got.collect()} == expected


def test_outlines_hold_exactly_their_places(spark):
    draw = random.Random(9)
    groups = {"one": [(5, 5)], "line": [(0, 0), (4, 4), (2, 2), (8, 8)], "box": [(0, 0), (0, 9000), (9000, 0), (9000, 9000), (4500, 0), (7, 7)]}
    groups["cloud"] = [(draw.randint(-9000, 9000), draw.randint(-50, 50)) for _ in range(300)]
    places = spark.createDataFrame([(name, *place) for name, all_of in groups.items() for place in all_of], "name string, px long, py long")
    shapes = outlines(places, ["name"]).cache()
    found = {r["name"]: ([tuple(c) for c in r["outline"]], r["doubled_area"]) for r in shapes.collect()}
    assert found["one"] == ([(5, 5)], 0) and found["line"] == ([(0, 0), (8, 8)], 0)
    assert found["box"] == ([(0, 0), (9000, 0), (9000, 9000), (0, 9000)], 2 * 9000 * 9000)
    corners = found["cloud"][0]
    edges = list(zip(corners, corners[1:] + corners[:1]))
    assert min(corners) == corners[0] and set(corners) <= set(groups["cloud"])

    def left(edge, c):
        (ax, ay), (bx, by) = edge
        return (bx - ax) * (c[1] - ay) - (by - ay) * (c[0] - ax)

    # No place lies outside, and no other one lies on an edge's inner side only by being a corner.
    assert all(left(edge, place) >= 0 for edge in edges for place in groups["cloud"]) and all(left(edge, c) > 0 for edge in edges for c in corners if c not in edge)
    probes = [(x, y) for x in (-9000, 0, 2, 5, 7, 8, 100, 9000) for y in (-50, 0, 2, 5, 8, 9000, 9001)]
    got = inside_outlines(shapes, spark.createDataFrame(probes, "px long, py long"))
    inside = {("cloud", *p) for p in probes if all(left(edge, p) >= 0 for edge in edges)} | {("one", 5, 5)} | {("line", i, i) for i in (0, 2, 5, 8)}
    assert {(r["name"], r["px"], r["py"]) for r in got.collect()} == inside | {("box", *p) for p in probes if 0 <= min(p) and max(p) <= 9000}


def test_a_place_meets_one_slice_with_two_edges():
    """However many corners an outline has, each place inside lies in one slice, between its two edges; others in none."""
    draw = random.Random(4)

    def turn(ax, ay, bx, by, x, y):
        return (bx - ax) * (y - ay) - (by - ay) * (x - ax)

    for width, height in [(0, 0), (0, 9), (9, 0), *[(9, 9)] * 60]:
        ring = corners_of([(draw.randint(0, width), draw.randint(0, height)) for _ in range(draw.randint(1, 12))])
        box = [(f(c[axis] for c in ring)) for axis in (0, 1) for f in (min, max)]
        for x, y in [(x, y) for x in range(-1, 11) for y in range(-1, 11)]:
            inside = box[0] <= x <= box[1] and box[2] <= y <= box[3] and all(turn(*a, *b, x, y) >= 0 for a, b in zip(ring, ring[1:] + ring[:1]))
            found = [s for s in slices(ring) if s[0] <= x <= s[1] and turn(*s[2:6], x, y) >= 0 >= turn(*s[6:], x, y)]
            assert len(found) == inside, (ring, x, y)


def test_stand_outlines_count_both_ends(spark, out_dir):
    """Made-up trips: one stand of three places, and ends inside, on the edge and outside of its outline."""
    corners = ["(-73.985,40.755)", "(-73.9845,40.755)", "(-73.985,40.7555)"]
    rows = [{"trip_id": i, "pickup_time": "2011-01-05 10:00:00", "pickup_point": corners[i % 3], "dropoff_point": point} for i, point in enumerate(
        ["(-73.9849,40.7551)", "(-73.98475,40.75525)", "(-73.9846,40.7554)", "(1e200,0)", None, "(-73.985,40.755)"])]
    save(spark, out_dir, "trips", [*rows, {"trip_id": 9, "pickup_point": "-73.9849, 40.7551"}])
    outline = "-73.985000 40.755000, -73.984500 40.755000, -73.985000 40.755500"
    (row,) = demand.stand_outlines(spark, out_dir).collect()
    assert (row["outline"], row["pickups"], row["dropoffs"]) == (outline, 7, 3) and abs(row["area"] - 0.0005**2 / 2) < 1e-15


def test_significant_cells_step_up(spark, small_tables):
    scored = cells.gi_star_all_cells(spark, small_tables).select("x", "y", "z", "n", "g").collect()
    tests = sorted((math.erfc(r["g"] / math.sqrt(2)) / 2, tuple(r)) for r in scored)
    last = max(p for i, (p, _) in enumerate(tests) if p <= 0.05 * (i + 1) / len(tests))
    expected = sorted((row for p, row in tests if p <= last), key=repr)
    assert listed(cells.significant_hot_cells(spark, small_tables).drop("p")) == expected
    assert cells.significant_hot_cells(spark, small_tables, false_finds=0.001).count() < len(expected)
    assert cells.significant_hot_cells(spark, small_tables).where(F.col("p") > last).isEmpty()

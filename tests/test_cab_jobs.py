"""Shifts, served places, hot areas of any size and list revisions against plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from made_tables import listed, save
from pyspark.sql import functions as F

from hotgrid.operators.hot_areas import hottest_areas
from hotgrid.operators.shifts import shifts
from hotgrid.plans import cabs, cells
from hotgrid.sources.tables import load_table, read_trips


def plain_shifts(trips, pause):
    """Shifts by their definition, with busy time counted second by second."""
    found = []
    for cab in {t[0] for t in trips}:
        mine = sorted(t[1:] for t in trips if t[0] == cab)
        groups = []
        for start, end in mine:
            ended = [e for s, e in mine if s < start]
            if not groups or (ended and start > max(ended) + pause and start != groups[-1][0][0]):
                groups.append([])
            groups[-1].append((start, end))
        for group in groups:
            busy = {second for start, end in group for second in range(start, end)}
            found.append((cab, group[0][0], max(e for _, e in group), len(group), len(busy)))
    return sorted(found)


def test_shifts_over_midnights_and_overlaps(spark):
    draw = random.Random(3)
    trips = []
    for cab in "abcdef":
        clock = 80_000
        for _ in range(40):
            clock += draw.choice([0, 0, 5, 400, 999, 1000, 1001, 5000, 90_000])
            trips.append((cab, clock, clock + draw.choice([0, 1, 300, 2000, 100_000])))
    trips += [("g", -90_000, -86_400), ("g", -85_400, -85_000), ("g", -83_999, 0)]
    got = shifts(spark.createDataFrame(trips, "cab string, started long, ended long"), "cab", 1000)
    expected = plain_shifts(trips, 1000)
    assert listed(got.select("cab", "started", "ended", "trips", "busy_seconds")) == sorted(expected, key=repr)
    assert sum(row[3] for row in expected) == len(trips) and [row[3] for row in expected if row[0] == "g"] == [2, 1]


def test_cab_shifts_of_odd_records(spark, out_dir):
    """Made-up trips: exactly four hours apart, copies, no cab, turned or unusable times."""
    def trip(name, cab, start, end):
        return {"trip_id": name, "medallion": cab, "pickup_time": start, "dropoff_time": end}

    first, second = trip(1, "A", "2011-01-05 08:00:00", "2011-01-05 08:10:00"), trip(2, "A", "2011-01-05 12:10:00 EST", "2011-01-05 12:20:00")
    save(spark, out_dir, "trips", [first, first, second, trip(3, "A", "2011-01-05 16:20:01", "2011-01-05 16:20:01"), trip(4, None, "2011-01-05 08:00:00", "2011-01-05 08:10:00"),
                                   trip(5, "B", "2011-01-05 08:00:00", "2011-01-05 07:59:59"), trip(6, "B", "2011-02-30 08:00:00", "2011-03-05 07:59:59"), trip(7, "B", None, None)])
    day = datetime(2011, 1, 5)
    late = day + timedelta(hours=16, minutes=20, seconds=1)
    assert listed(cabs.cab_shifts(spark, out_dir)) == [("A", late, late, 1, 0, 0), ("A", day + timedelta(hours=8), day + timedelta(hours=12, minutes=20), 2, 1200, 14_400)]


def test_cabs_of_every_week(spark, small_tables):
    trips = read_trips(load_table(spark, small_tables, "trips"), "medallion").where("medallion is not null")
    served, seen = defaultdict(set), set()
    for row in trips.collect():
        x, y = math.floor(row["x"] / 0.01), math.floor(row["y"] / 0.01)
        if -7450 <= x <= -7370 and 4050 <= y <= 4090:
            seen.add(row["ts"].date())
            for later in range(14):
                served[x, y, row["ts"].date() + timedelta(later), later // 7].add(row["medallion"])
    keys = {key[:3] for key in served if key[2] <= max(seen)}
    expected = {key: (len(served.get((*key, 0), ())), len(served.get((*key, 1), ()))) for key in keys}
    got = cabs.cabs_by_week(spark, small_tables).collect()
    assert {(r["x"], r["y"], r["week_end"]): (r["cabs"], r["previous_cabs"]) for r in got} == expected and len(got) == len(expected) > 100


def test_hot_areas_are_the_best_of_all(spark):
    draw = random.Random(5)
    counts = {(x, y): draw.choice([1, 2, 3, 30]) for x in range(-2, 5) for y in range(3, 8) if draw.random() < 0.7}
    total, areas = sum(counts.values()), []
    for x1, x2, y1, y2 in ((a, b, c, d) for a in range(-2, 5) for b in range(a, 5) for c in range(3, 8) for d in range(c, 8)):
        n = sum(v for (x, y), v in counts.items() if x1 <= x <= x2 and y1 <= y <= y2)
        e = total * (x2 - x1 + 1) * (y2 - y1 + 1) / 35
        if n > e:
            areas.append((-(n * math.log(n / e) + ((total - n) * math.log((total - n) / (total - e)) if n < total else 0)), x1, y1, x2, y2, n, e))
    expected = []
    for score, x1, y1, x2, y2, n, e in sorted(areas):
        if len(expected) < 4 and all(x2 < r[1] or x1 > r[2] or y2 < r[3] or y1 > r[4] for r in expected):
            expected.append((len(expected) + 1, x1, x2, y1, y2, n, pytest.approx(e), pytest.approx(-score)))
    table = spark.createDataFrame([(*place, n) for place, n in counts.items()], "x int, y int, n long")
    assert [tuple(r) for r in hottest_areas(table, (-2, 4), (3, 7), 4).orderBy("rank").collect()] == expected
    assert hottest_areas(table.where("false"), (-2, 4), (3, 7)).isEmpty()
    alone = hottest_areas(spark.createDataFrame([(0, 5, 7)], "x int, y int, n long"), (-2, 4), (3, 7)).collect()
    assert [tuple(r)[:6] for r in alone] == [(1, 0, 0, 5, 5, 7)] and alone[0]["score"] == pytest.approx(7 * math.log(35))


def test_revisions_lead_to_each_days_list(spark, small_tables, out_dir):
    changes = cells.hot_cell_revisions(spark, small_tables).collect()
    trips = load_table(spark, small_tables, "trips")
    dates = sorted(r[0] for r in trips.select(F.to_date("received_at")).distinct().collect())
    for number, until in enumerate((dates[0], dates[len(dates) // 2], dates[-1])):
        folder = f"{out_dir}/{number}"
        trips.where(F.to_date("received_at") <= F.lit(until)).write.parquet(f"{folder}/trips.parquet")
        shown = {}
        for row in sorted((r for r in changes if r["revised_on"] <= until), key=lambda r: (r["revised_on"], r["change"])):
            cell = row["x"], row["y"], row["z"]
            assert (cell in shown) == (row["change"] == "left")
            shown.pop(cell) if cell in shown else shown.update({cell: row})
        listed_now = {(r["x"], r["y"], r["z"]): r["rank"] for r in cells.hot_cells_with_scores(spark, folder).collect()}
        assert set(shown) == set(listed_now)
        assert all(listed_now[cell] == row["rank"] for cell, row in shown.items() if row["revised_on"] == until)
    assert isinstance(changes[0]["revised_on"], date)

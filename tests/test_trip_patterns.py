"""Jobs on vendors, drop-offs, trends, flows, forecasts and stands against plain Python and their laws."""

from __future__ import annotations

import csv
import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import median

import pytest
from made_tables import listed, save
from pyspark.sql import functions as F

from hotgrid.operators.components import components
from hotgrid.operators.forecast import forecast_daily_counts
from hotgrid.operators.nearest import gathered, nearest_places
from hotgrid.operators.stands import stands
from hotgrid.operators.trends import mann_kendall
from hotgrid.plans import cells, demand, loading, trips
from hotgrid.sources.sinks import write_csv
from hotgrid.sources.tables import load_table, read_delimited_text


def test_each_vendor_is_scored_alone(spark, small_tables, out_dir):
    got = cells.hot_cells_per_vendor(spark, small_tables)
    one = got.select(F.min("vendor")).first()[0]
    load_table(spark, small_tables, "trips").where(F.col("vendor") == one).write.parquet(f"{out_dir}/trips.parquet")
    assert listed(got.where(F.col("vendor") == one).drop("vendor")) == listed(cells.hot_cells_with_scores(spark, out_dir))


def test_dropoffs_are_pickups_of_the_turned_table(spark, small_tables, out_dir):
    load_table(spark, small_tables, "trips").select(
        "trip_id", F.col("dropoff_point").alias("pickup_point"), F.col("dropoff_time").alias("pickup_time")
    ).write.parquet(f"{out_dir}/trips.parquet")
    got = cells.dropoff_hot_cells(spark, small_tables)
    assert listed(got.drop("pickup_g")) == listed(cells.hot_cells_with_scores(spark, out_dir))
    starts = {tuple(row)[:3]: row["g"] for row in cells.gi_star(spark, small_tables).select("x", "y", "z", "g").collect()}
    assert all(row["pickup_g"] == starts.get((row["x"], row["y"], row["z"])) for row in got.collect())


def test_trend_of_every_place(spark, small_tables):
    series = defaultdict(dict)
    for row in cells.gi_star_all_cells(spark, small_tables).collect():
        series[row["x"], row["y"]][row["z"]] = row["g"]
    got = {(r["x"], r["y"]): r for r in cells.hot_cell_trends(spark, small_tables).collect()}
    assert set(got) == {(r["x"], r["y"]) for r in cells.cell_counts(spark, small_tables).collect()}
    for place, row in got.items():
        g = [series[place][day] for day in range(1, 32)]
        s = sum((b > a) - (b < a) for i, a in enumerate(g) for b in g[i + 1 :])
        v = (62310 - sum(t * (t - 1) * (2 * t + 5) for t in Counter(g).values())) / 18
        trend = (s - math.copysign(1, s)) / math.sqrt(v) if s else 0.0
        assert (row["hot_days"], row["s"], row["trend"]) == (sum(x >= 1.96 for x in g), s, pytest.approx(trend))
        assert row["direction"] == ("rising" if trend >= 1.96 else "falling" if trend <= -1.96 else "steady")


def test_missing_scores_show_no_trend(spark):
    rows = [(1, day, None) for day in range(5)] + [(2, day, float(day)) for day in range(5)]
    got = mann_kendall(spark.createDataFrame(rows, "id int, day int, g double"), ["id"], "day", "g", high=3.0)
    assert [tuple(r) for r in got.orderBy("id").select("id", "hot_days", "s", "direction").collect()] == [(1, 0, 0, "steady"), (2, 2, 10, "rising")]


def test_flows_count_trips_and_take_the_median(spark, out_dir):
    here, there, away = "(-73.985,40.755)", "(-73.965,40.775)", "(0,0)"

    def trip(start, end, minute, pickup_time="2011-01-05 10:00:00"):
        return {"pickup_point": start, "dropoff_point": end, "pickup_time": pickup_time, "dropoff_time": f"2011-01-05 10:{minute:02d}:00"}

    late = trip(here, there, 0, "2011-01-05 10:30:00")
    save(spark, out_dir, "trips", [trip(here, there, 4), trip(here, there, 9), late, trip(here, there, 1, "noon"), trip(here, away, 3), trip(there, there, 2, None), trip(here, "(,)", 1)])
    got = {tuple(r)[:4]: tuple(r)[4:] for r in trips.trip_flows(spark, out_dir).collect()}
    assert got == {(-7399, 4075, -7397, 4077): (4, median([240, 540, -1800])), (-7397, 4077, -7397, 4077): (1, None)}


def test_forecast_beats_the_week_before_and_ignores_what_follows(spark, small_tables):
    got = demand.forecast_cell_demand(spark, small_tables).collect()
    dated = cells.pickups(spark, small_tables).select(F.to_date("ts").alias("day"), F.floor(F.col("x") / 0.01).alias("x"), F.floor(F.col("y") / 0.01).alias("y"))
    came = Counter(map(tuple, dated.collect()))
    assert all(row["trips"] == came[row["pickup_date"], row["x"], row["y"]] for row in got)
    own = sum((row["trips"] - row["predicted"]) ** 2 for row in got)
    assert own < sum((row["trips"] - came[row["pickup_date"] - timedelta(7), row["x"], row["y"]]) ** 2 for row in got)

    as_of = date(2011, 1, 25)
    daily = spark.createDataFrame([(as_of - timedelta(1), 1, 1, 21), (as_of, 1, 1, 5), (as_of, 2, 2, 9)], "pickup_date date, x int, y int, trips bigint")
    few = {r["pickup_date"]: (r["x"], r["trips"], r["predicted"]) for r in forecast_daily_counts(daily, as_of, 7).collect()}
    assert few[as_of] == (1, 5, 0.0) and few[as_of + timedelta(6)] == (1, 0, 7.0) and len(few) == 7


def test_stands_equal_brute_force(spark, data_dir):
    kept = cells.clip_cells(spark, f"{data_dir}/sf0.001").count()
    got = {(r["x"], r["y"]): tuple(r)[2:] for r in demand.pickup_stands(spark, f"{data_dir}/sf0.001", share=100).collect()}
    bounds = F.floor(F.col("x") / 0.01).between(-7450, -7370) & F.floor(F.col("y") / 0.01).between(4050, 4090)
    places = Counter((r["x"], r["y"]) for r in cells.pickups(spark, f"{data_dir}/sf0.001").where(bounds).collect())
    assert sum(places.values()) == kept

    def near(a):
        return [b for b in places if math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2) <= 0.001]

    dense = {a: near(a) for a in places if 100 * sum(places[b] for b in near(a)) >= kept}
    stand = {}
    for first in sorted(dense):
        todo = [first] if first not in stand else []
        while todo:
            at = todo.pop()
            if at not in stand:
                stand[at] = first
                todo += [b for b in dense[at] if b in dense]
    total = Counter()
    for a, first in stand.items():
        total[first] += places[a]
    assert got == {a: (places[a], *first, total[first]) for a, first in stand.items()}
    assert got


def test_one_busy_tile_and_none(spark):
    rows = [(0.0, 0.0, 50), (0.0005, 0.0, 1), (0.0012, 0.0, 1), (5.0, 5.0, 1)]
    got = stands(spark.createDataFrame(rows, "x double, y double, m bigint"), 0.001, 2)
    assert listed(got) == [(0.0, 0.0, 50, 0.0, 0.0, 51), (0.0005, 0.0, 1, 0.0, 0.0, 51)]
    assert stands(spark.createDataFrame([], "x double, y double, m bigint"), 0.001, 2).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.range(1).selectExpr("500", "300"))
    assert {(r["root"], r["n"]) for r in components(chain).groupBy("root").agg(F.count("*").alias("n")).collect()} == {(1, 200), (300, 2)}


def test_strict_load_writes_whole_tables_only(spark, out_dir):
    save(spark, out_dir, "areas", [{"area_id": 1, "rectangle": "0,0,1,1"}] * 2)
    save(spark, out_dir, "points", [{"point_id": 1, "point": "1,2"}, {"point_id": 2, "point": "1,NaN"}])
    save(spark, out_dir, "zones", [])
    save(spark, out_dir, "trips", [{"trip_id": 4, "pickup_point": "(1,2)"}, {"trip_id": 3}])
    got = loading.strict_load(spark, out_dir, f"{out_dir}/typed")
    assert listed(got) == [("areas", "loaded", 2, None), ("points", "failed", 0, 2), ("trips", "failed", 0, 3), ("zones", "loaded", 0, None)]
    assert spark.read.parquet(f"{out_dir}/typed/areas").select("x1", "y2").distinct().collect() == [(0.0, 1.0)]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{out_dir}/typed/points")


def test_texts_keep_separators_quotes_breaks_and_blanks(spark, out_dir):
    texts = [' 0,0,2,2', '0,0,2,2 ', 'a\tb', 'say "x"', "two\nlines", "back\\slash", "0,0,2,2"]
    with open(f"{out_dir}/zones.txt", "w", newline="") as file:
        csv.writer(file, delimiter="\t").writerows([text, "custom"] for text in texts)
    read = read_delimited_text(spark, f"{out_dir}/zones.txt", "rectangle")
    assert sorted(r[0] for r in read.collect()) == sorted(texts)
    assert sorted(r[0] for r in write_csv(read, f"{out_dir}/written").collect()) == sorted(texts)


def by_distance(place, known, k=3):
    """Brute force: rank, id and distance of the nearest places."""
    ranked = sorted((math.sqrt((place[0] - x) ** 2 + (place[1] - y) ** 2), i) for i, (x, y) in known.items())
    return [(rank, i, pytest.approx(d)) for rank, (d, i) in enumerate(ranked[:k], 1)]


def test_nearest_places_far_apart_equal_and_few(spark):
    known = {1: (0.0, 0.0), 2: (0.0, 0.0), 3: (1e9, -1e9), 4: (-2.0, 0.0), 5: (2.0, 0.0)}
    places = spark.createDataFrame([(i, x, y) for i, (x, y) in known.items()], "point_id bigint, x double, y double")
    asked = [(0.0, 0.0), (1e9, 0.0), (-1e12, 5.0)]
    found = nearest_places(spark.createDataFrame(asked, "x double, y double"), places).orderBy("rank").collect()
    for place in asked:
        assert [tuple(r)[2:] for r in found if (r["x"], r["y"]) == place] == by_distance(place, known)
    assert nearest_places(spark.createDataFrame(asked, "x double, y double"), places.where("point_id > 3")).count() == 6
    assert nearest_places(spark.createDataFrame(asked, "x double, y double"), places.where("point_id > 9")).count() == 0


def test_neighbouring_locations_share_the_first_steps(spark):
    """A search goes down from few large tiles of locations, not from every small one."""
    tiles = [(x, y, x / 8, x / 8 + 0.1, y / 8, y / 8 + 0.1) for x in range(-8, 8) for y in range(-8, 8)]
    asked = spark.createDataFrame(tiles, "qx long, qy long, qx_lo double, qx_hi double, qy_lo double, qy_hi double")
    assert [gathered(asked, step, 3).count() for step in range(4)] == [256, 16, 4, 4]
    assert tuple(gathered(asked, 1, 2).where("cqx = -2 and cqy = 1").first()) == (-2, 1, -1, 0, -1.0, -0.525, 0.5, 0.975)

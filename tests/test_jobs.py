"""Whole jobs over the table sets: brute-force SQL agreement, laws, and written files."""

from __future__ import annotations

import csv
import glob
import os

import duckdb
import pytest

from hotgrid.functions.sql import register_sql_functions
from hotgrid.plans import cells, requests, trips

TABLES = ["trips", "zones", "areas", "points", "requests", "grids"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def rows(values):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in values), key=repr)


def test_laws_on_cells(spark, small_tables):
    clipped = cells.clip_cells(spark, small_tables).count()
    counts = cells.cell_counts(spark, small_tables)
    assert counts.agg({"n": "sum"}).first()[0] == clipped
    pairs = {tuple(r) for r in cells.cell_neighbors(spark, small_tables).collect()}
    assert all((nx, ny, nz, x, y, z) in pairs for x, y, z, nx, ny, nz in pairs)
    hot = cells.trips_in_hot_cells(spark, small_tables).groupBy("rank").count()
    best = cells.hot_cells_with_scores(spark, small_tables).join(
        cells.gi_star(spark, small_tables).select("x", "y", "z", "n"), ["x", "y", "z"]
    )
    assert {r["rank"]: r["count"] for r in hot.collect()} == {r["rank"]: r["n"] for r in best.collect()}


def test_trip_outputs_partition_rows(spark, small_tables, out_dir):
    total = trips.dedup_trips(spark, small_tables).count()
    raw = spark.read.parquet(f"{small_tables}/trips.parquet")
    assert total == raw.select("trip_id").distinct().count()
    typed = trips.ingest_trips(spark, small_tables, out_dir).count()
    quarantine = spark.read.parquet(out_dir + "/quarantine").count()
    assert typed + quarantine == raw.count()
    assert typed == trips.read_trips(spark, small_tables).count()
    assert trips.ingest_trips(spark, small_tables, out_dir).count() == typed
    report = {r["outcome"]: r["rows"] for r in trips.trip_quality_report(spark, small_tables).collect()}
    assert sum(report.values()) == raw.count()
    assert report["inside"] == cells.clip_cells(spark, small_tables).count()


def read_csv_rows(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(f, newline="") as fh:
            out += list(csv.reader(fh))
    return out


def test_hot_cell_file_in_rank_order(spark, small_tables, out_dir):
    cells.hot_cell_analysis(spark, small_tables, out_dir)
    written = [tuple(int(v) for v in r) for r in read_csv_rows(out_dir)]
    ranked = [(r["x"], r["y"], r["z"]) for r in cells.hot_cells_with_scores(spark, small_tables).orderBy("rank").collect()]
    assert written == ranked


def test_sql_functions_on_texts(spark):
    register_sql_functions(spark)
    calls = {
        "ST_Within('1', '4,9', 3)": True, "ST_Within('1,1', '4,5', 5)": True, "ST_Within('1,1', '4,5', 4.9)": False, "ST_Within('1,x', '4,5', 9)": None,
        "ST_Within(NULL, '1', 1)": None, "ST_Within('1', '4,x', 3)": True, "ST_Contains('0,0,2,2', '2,0')": True, "ST_Contains('2,2,0,0', '1,1')": False,
        "ST_Contains('0,0,2', '1,1')": None, "ST_Contains('0,0,2,2', '1,')": None,
    }
    assert list(spark.sql("SELECT " + ", ".join(calls)).first()) == list(calls.values())


def test_per_grid_and_per_month_agree_with_single_grid(spark, small_tables):
    def cells_of(df):
        return sorted((r["rank"], r["x"], r["y"], r["z"], round(r["g"], 9)) for r in df.collect())

    per_grid = cells.hot_cells_per_grid(spark, small_tables)
    assert cells_of(per_grid.where("grid_id = 1")) == cells_of(cells.hot_cells_with_scores(spark, small_tables))
    assert cells_of(per_grid.where("grid_id = 5")) == cells_of(cells.hot_cells_day_of_year(spark, small_tables))
    months = cells.hot_cells_per_month(spark, small_tables)
    assert months.groupBy("month").count().where("count > 50").count() == 0


def test_ranked_cells_prefix_is_top(spark, small_tables):
    ranked = cells.ranked_cells(spark, small_tables)
    assert ranked.count() == cells.gi_star(spark, small_tables).count()
    top = {(r["rank"], r["x"], r["y"], r["z"]) for r in cells.hot_cells_with_scores(spark, small_tables).collect()}
    head = {(r["rank"], r["x"], r["y"], r["z"]) for r in ranked.where("rank <= 50").collect()}
    assert top == head

"""Decoding of coordinate, rectangle and time text, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hotgrid.functions.text import coordinate_array, parse_number, parse_pickup_time
from hotgrid.sources.tables import bad_point_rows, decode_rectangles, read_points, read_trips


def test_numbers_accept_decimals_only(spark):
    # Made up for the test, malformed texts included on purpose.
    texts = ["1.5", " -2 ", "+3.", ".5", "1e2", "1d", "NaN", "inf", "", "x", "1e400", "1,2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", parse_number(F.col("t")).alias("v")).collect()}
    assert got["1.5"] == 1.5 and got[" -2 "] == -2.0 and got["+3."] == 3.0 and got[".5"] == 0.5
    assert got["1e2"] == 100.0
    for bad in ("1d", "NaN", "inf", "", "x", "1,2"):
        assert got[bad] is None
    assert got["1e400"] == float("inf")  # decodes, but is rejected as not finite


def test_points_valid_and_rejected_cover_every_row(spark):
    # Made up for the test, malformed texts included on purpose.
    rows = [
        (1, "-73.98,40.75"),
        (2, " -73.98 , 40.75 "),
        (3, "-73.98,40.75,12"),
        (4, "-73.98,40.75,"),
        (5, None),
        (6, "NaN,1"),
        (7, "1"),
        (8, "-88.1;32.3"),
        (9, "inf,40.1"),
        (10, "x,1"),
        (11, ""),
        (5, None),  # a repeated row stays repeated
    ]
    df = spark.createDataFrame(rows, "point_id bigint, point string").withColumns(
        {"category": F.lit(None).cast("string"), "observed_at": F.lit(None).cast("timestamp_ntz")}
    )
    good = sorted(r["point_id"] for r in read_points(df).collect())
    bad = sorted((r["point_id"], r["reason"]) for r in bad_point_rows(df).collect())
    assert good == [1, 2, 3, 4]
    assert bad == [(5, "missing"), (5, "missing"), (6, "malformed"), (7, "malformed"), (8, "malformed"),
                   (9, "malformed"), (10, "malformed"), (11, "malformed")]


def test_rectangles_keep_corner_order(spark):
    df = spark.createDataFrame(
        [(1, "2,2,0,0"), (2, "0, 0, 1, 1"), (3, "0,0,1"), (4, "0;0;1;1"), (5, "0,0,1,1,")], "id bigint, rectangle string"
    )
    got = {r["id"]: (r["x1"], r["y1"], r["x2"], r["y2"]) for r in decode_rectangles(df).collect()}
    assert got == {1: (2.0, 2.0, 0.0, 0.0), 2: (0.0, 0.0, 1.0, 1.0), 5: (0.0, 0.0, 1.0, 1.0)}


def test_pickup_time_rules(spark):
    texts = {
        "2009-01-15 12:30:00": dt.datetime(2009, 1, 15, 12, 30),
        "2009-01-15 12:30:00 junk": dt.datetime(2009, 1, 15, 12, 30),
        "  2011-01-17 11:32:24": dt.datetime(2011, 1, 17, 11, 32, 24),
        "2011-01-16 08:47:43.000": dt.datetime(2011, 1, 16, 8, 47, 43),
        "2009": None,
        "2009-01-15": None,
        "2009-02-30 01:00:00": None,
        "2011-01-15 24:00:00": None,
        "2011-01-21T12:48:37": None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_pickup_time(F.col("t")).alias("ts")).collect()}
    assert got == texts


def test_trip_points_strip_parentheses(spark):
    # Made up for the test, malformed texts included on purpose.
    rows = [
        (1, "2011-01-05 10:00:00", "(-73.978513,40.757214)"),
        (2, "2011-01-05 10:00:00", " (-73.978513, 40.757214) "),
        (3, "2011-01-05 10:00:00", "-73.978513,40.757214"),
        (4, "2011-01-05 10:00:00", "(,)"),
        (5, "2011-01-05 10:00:00", "(-73.98,)"),
        (6, "2011-01-05 10:00:00", "(NaN,NaN)"),
        (7, None, "(-73.978513,40.757214)"),
    ]
    df = spark.createDataFrame(rows, "trip_id bigint, pickup_time string, pickup_point string")
    assert sorted(r["trip_id"] for r in read_trips(df).collect()) == [1, 2, 3]


def test_coordinate_arrays_drop_trailing_empty_fields(spark):
    df = spark.createDataFrame([("0,0,",), ("1",), ("",), (",,",), ("1,x",)], "t string")
    got = [r["c"] for r in df.select(coordinate_array(F.col("t")).alias("c")).collect()]
    assert got == [[0.0, 0.0], [1.0], [None], [], [1.0, None]]

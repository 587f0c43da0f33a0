"""Sums over places inside rectangles, beside a comparison of every pair."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from hotgrid.operators.area_sums import sums_inside
from hotgrid.operators.zones import zone_counts


def test_sums_equal_a_comparison_of_all_pairs():
    random = np.random.default_rng(5)
    for places in (1, 2, 7, 64, 500):
        x, y = random.integers(0, 20, (2, places)).astype(float)
        m = random.integers(1, 9, places)
        low = random.integers(-3, 22, (2, 300)).astype(float)
        boxes = np.concatenate([low, low + random.integers(0, 15, (2, 300))])
        inside = (boxes[0][:, None] <= x) & (x <= boxes[2][:, None]) & (boxes[1][:, None] <= y) & (y <= boxes[3][:, None])
        assert sums_inside(x, y, m, boxes).tolist() == (inside @ m).tolist()


def test_many_zones_around_every_pickup(spark):
    """100,000 zones that hold nearly all of 100,000 places would be ten billion pairs."""
    n = 100_000
    pickups = spark.range(n).select((F.col("id") % 1000).cast("double").alias("x"), F.col("id").cast("double").alias("y"), F.lit(date(2011, 1, 5)).alias("day"))
    zones = spark.range(n).select(
        F.col("id").cast("string").alias("rectangle"), F.lit(1000.0).alias("x1"), (F.col("id") % 100).cast("double").alias("y1"), F.lit(0.0).alias("x2"), F.lit(float(n)).alias("y2")
    )
    counts = zone_counts(zones, pickups, extra_keys=["day"])
    wrong = counts.where(F.col("count") != n - F.col("rectangle").cast("bigint") % 100)
    assert counts.count() == n and wrong.isEmpty()


def test_empty_zones_and_repeated_lines_among_many(spark):
    """Two lines a zone; every hundredth zone lies beside all places."""
    n = 50_000
    pickups = spark.range(n).select((F.col("id") % 1000).cast("double").alias("x"), F.col("id").cast("double").alias("y"))
    side = F.when(F.col("id") % 100 == 0, 5000.0).otherwise(0.0)
    zone = spark.range(n).select(F.col("id").cast("string").alias("rectangle"), side.alias("x1"), F.lit(0.0).alias("y1"), (side + 1000).alias("x2"), F.lit(float(n)).alias("y2"))
    zones = zone.union(zone)
    every = zone_counts(zones, pickups, include_empty=True).groupBy("count").agg(F.count("*").alias("zones"))
    assert sorted(map(tuple, every.collect())) == [(0, n // 100), (2 * n, n - n // 100)]
    once = zone_counts(zones, pickups, per_line=False).groupBy("count").agg(F.count("*").alias("zones"))
    assert list(map(tuple, once.collect())) == [(n, n - n // 100)]

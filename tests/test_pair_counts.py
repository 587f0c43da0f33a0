"""Exact pair counts by blocks against comparing all pairs, on small made-up places."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from hotgrid.operators import pair_tree


@pytest.mark.parametrize("block,page", [(1024, 64), (5, 3)])
def test_pairs_of_every_set_and_radius(spark, monkeypatch, block, page):
    monkeypatch.setattr(pair_tree, "BLOCK", block)
    monkeypatch.setattr(pair_tree, "PAGE", page)
    draw = random.Random(4)
    places = Counter((draw.choice("ab"), draw.randint(0, 30) / 10, draw.choice([0.0, 0.3, 1e300, -2.5, draw.random()])) for _ in range(400))
    radii = [0.0, 0.3, 0.1, 1.7, 3.0, 1e200, None, -1.0]
    got = pair_tree.count_close_pairs(
        spark.createDataFrame([(*place, m) for place, m in places.items()], "set string, x double, y double, m bigint"),
        spark.createDataFrame([(d,) for d in [*radii, 0.3]], "d double"),
    )
    expected = Counter()
    for (s, x, y), m in places.items():
        for (t, u, v), n in places.items():
            if s == t:
                square = (x - u) * (x - u) + (y - v) * (y - v)
                for d in radii:
                    if d is not None and square**0.5 <= d:
                        expected[s, d] += m * n
    assert {(r["set"], r["d"]): r["pairs"] for r in got.collect()} == expected


def test_no_places_have_no_pairs(spark):
    none = spark.createDataFrame([], "set string, x double, y double, m bigint")
    assert pair_tree.count_close_pairs(none, spark.createDataFrame([(1.0,)], "d double")).count() == 0


def test_places_travel_by_page_not_by_pair(spark):
    """A radius cuts between more and more blocks as places grow, so their places must not be joined to each such pair."""
    places = spark.range(2000).selectExpr("'' AS set", "id % 50 / 1D AS x", "id / 50D AS y", "1L AS m")
    counts = pair_tree.count_close_pairs(places, spark.createDataFrame([(100.0,), (0.0,)], "d double"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" not in plan and "SortMergeJoin" not in plan
    assert {r["d"]: r["pairs"] for r in counts.collect()} == {100.0: 2000 * 2000, 0.0: 2000}

"""Sums over the places inside many rectangles, without pairing rectangles with places.

Places are cut into upright strips that hold about equally many. A rectangle goes once to each strip that it touches,
and a strip answers all its rectangles together: the places are ordered by x and numbered by y, and halving the numbers
again and again tells how much lies between two places in that order and below a number. So the work grows with the
number of places and rectangles, however many places each rectangle holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.sources.store import MOST_STRIPS, add_strips, even_edges

#: Strips at least, so that there is work for many tasks, and places that a strip should hold at most.
STRIPS, PLACES = 64, 2_000_000
_BOX = ("x_min", "y_min", "x_max", "y_max")


def _sums_below(numbers: np.ndarray, m: np.ndarray, begin: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """For each query, the sum of m from `begin` up to before `end` where the number is below `limit`."""
    total = np.zeros(len(begin), np.int64)
    for bit in reversed(range(len(numbers).bit_length())):
        low = (numbers >> bit) & 1 == 0
        before, weight = (np.concatenate([[0], np.cumsum(v)]) for v in (low, np.where(low, m, 0)))
        upper = (limit >> bit) & 1 == 1
        total += np.where(upper, weight[end] - weight[begin], 0)
        begin, end = (np.where(upper, before[-1] + at - before[at], before[at]) for at in (begin, end))
        numbers, m = (np.concatenate([v[low], v[~low]]) for v in (numbers, m))
    return total


def sums_inside(x: np.ndarray, y: np.ndarray, m: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The sum of m over the places inside each box (rows x_min, y_min, x_max, y_max), edges included."""
    order = np.argsort(x)
    x, y, m = x[order], y[order], m[order]
    by_y = np.argsort(y)
    numbers = np.empty(len(y), np.int64)
    numbers[by_y] = np.arange(len(y))
    begin, end = np.searchsorted(x, boxes[0], "left"), np.searchsorted(x, boxes[2], "right")
    low, high = np.searchsorted(y[by_y], boxes[1], "left"), np.searchsorted(y[by_y], boxes[3], "right")
    sums, met = np.zeros(boxes.shape[1], np.int64), np.flatnonzero((begin < end) & (low < high))
    upto, below = (_sums_below(numbers, m, begin[met], end[met], limit[met]) for limit in (high, low))
    sums[met] = upto - below
    return sums


def _of_strip(keys: list[str], types: list[pa.DataType]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def count(areas: pa.Table, places: pa.Table) -> pa.Table:
        schema = pa.schema([("area", pa.int64()), *zip(keys, types), ("total", pa.int64())])
        if not areas.num_rows or not places.num_rows:
            return schema.empty_table()
        boxes, area = np.stack([areas[name].to_numpy() for name in _BOX]), areas["area"].to_numpy()
        parts = []
        for group in places.group_by(["strip", *keys], use_threads=False).aggregate([(name, "list") for name in "xym"]).to_batches(max_chunksize=1):
            sums = sums_inside(*(group[f"{name}_list"].flatten().to_numpy() for name in "xym"), boxes)
            found = np.flatnonzero(sums)
            parts.append(pa.table([pa.array(area[found]), *(pa.repeat(group[key][0], len(found)) for key in keys), pa.array(sums[found])], schema=schema))
        return pa.concat_tables(parts)

    return count


def area_sums(areas: DataFrame, places: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of m over the places inside each area, for each value of the keys: area, keys, total. Zeros are left out.

    `areas` has area (a distinct bigint), x_min, y_min, x_max and y_max; `places` has finite x and y, the keys, and m, above 0.
    Both are read more than once.
    """
    strips = min(max(STRIPS, math.ceil(places.count() / PLACES)), MOST_STRIPS)
    edges = even_edges(places, strips)
    touched = add_strips(areas, edges, first="x_min", last="x_max").select("area", *_BOX, F.explode(F.sequence("first", "last")).alias("strip"))
    placed = add_strips(places, edges, strip="x").select("strip", "x", "y", "m", *keys)
    from_spark = {"date": pa.date32(), "string": pa.string(), "bigint": pa.int64(), "int": pa.int32()}
    kinds = [placed.schema[key].dataType.simpleString() for key in keys]
    schema = ", ".join(["area bigint", *(f"`{key}` {kind}" for key, kind in zip(keys, kinds)), "total bigint"])
    met = touched.groupBy("strip").cogroup(placed.groupBy("strip")).applyInArrow(_of_strip(keys, [from_spark[kind] for kind in kinds]), schema)
    return met.groupBy("area", *keys).agg(F.sum("total").alias("total"))

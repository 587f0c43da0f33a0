"""Exact counts of close pairs at any radius, without comparing most of them.

Locations are packed into blocks of neighbours. Two bounding boxes tell most pairs at once: if even their farthest
corners are within the radius, all pairs count by multiplication, and if their nearest edges are beyond it, none does.
Only where a radius cuts between two blocks do the locations of one meet the other's box, and only where it cuts there
are locations compared. A large radius thus costs about as much as a small one.

Blocks are dealt into pages, and every two pages meet in a task. So a block travels once for each page, however many
other blocks a radius cuts from it.

The bounds are computed by the same rounded operations as a distance. Rounding keeps order, so they hold exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotgrid.session import cut_lineage

#: Locations of a block, and blocks of one set that a page should hold at most.
BLOCK, PAGE = 64, 32_768
#: Pages at least, so that there is work for many tasks.
PAGES = 8
#: Lines of a block's locations compared at once.
LINES = 1024
_BOX = ["x1", "y1", "x2", "y2"]
_BLOCKS = "set string, slab int, run int, x1 double, y1 double, x2 double, y2 double, m bigint, packed binary"


def _pack(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of consecutive locations; every block holds one set."""
    run = 0
    for batch in batches:
        sets = batch["set"].to_pylist()
        x, y, m = (batch[name].to_numpy() for name in ("x", "y", "m"))
        cuts = [i for i in range(1, len(sets)) if sets[i] != sets[i - 1]]
        rows = []
        for begin, end in zip([0, *cuts], [*cuts, len(sets)]):
            for i in range(begin, end, size):
                part = slice(i, min(i + size, end))
                box = [float(f(v[part])) for f in (np.min, np.max) for v in (x, y)]
                rows.append((sets[i], batch["slab"][0].as_py(), run, *box, int(m[part].sum()), np.stack([x[part], y[part], m[part].astype(float)]).tobytes()))
                run += 1
        if rows:
            types = [pa.string(), pa.int32(), pa.int32(), *[pa.float64()] * 4, pa.int64(), pa.binary()]
            names = ["set", "slab", "run", *_BOX, "m", "packed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def location_blocks(locations: DataFrame) -> DataFrame:
    """Pack locations (set, x, y, m) into blocks: slabs of like x, cut by y, so that boxes are about square."""
    slabs = max(round(math.sqrt(locations.count() / BLOCK)), 1)
    dealt = locations.repartitionByRange(slabs, "set", "x").sortWithinPartitions("set", "y")
    return dealt.select("set", F.spark_partition_id().alias("slab"), "x", "y", "m").mapInArrow(partial(_pack, BLOCK), _BLOCKS)


def _cut(radii: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the first radius that reaches from box a to box b, and of the first that holds all pairs."""
    near = [np.maximum(np.maximum(a[i] - b[i + 2], b[i] - a[i + 2]), 0.0) for i in (0, 1)]
    far = [np.maximum(a[i + 2] - b[i], b[i + 2] - a[i]) for i in (0, 1)]
    first, last = (np.searchsorted(radii, np.sqrt(dx * dx + dy * dy)) for dx, dy in (near, far))
    return first, last


def _meet(blocks: pa.Table) -> pa.Table:
    """Ordered pairs within each radius between the blocks of two pages, or of one page with itself."""
    radii = np.array(blocks["radii"][0].as_py(), float)
    box, held, page = np.stack([blocks[c].to_numpy() for c in _BOX]), blocks["m"].to_numpy(), blocks["page"].to_numpy()
    packed = [np.frombuffer(one.as_py()).reshape(3, -1) for one in blocks["packed"]]
    # Short blocks are filled up with places that are near to nothing.
    places = np.full((3, len(packed), max(one.shape[1] for one in packed)), np.nan)
    for i, one in enumerate(packed):
        places[:, i, : one.shape[1]] = one
    (x, y), m = places[:2], np.nan_to_num(places[2]).astype(np.int64)
    low, high = (blocks[c][0].as_py() for c in ("low", "high"))
    ones, others = np.flatnonzero(page == low), np.flatnonzero(page == high)
    # Pairs that count from a radius on, and pairs that count at one radius.
    since, at = np.zeros(len(radii) + 1, np.int64), np.zeros(len(radii), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        for i, a in enumerate(ones):
            b = others[i:] if low == high else others
            times = np.where(b == a, 1, 2)
            first, last = _cut(radii, box[:, a, None], box[:, b])
            whole = first == last
            np.add.at(since, last[whole], held[a] * (times * held[b])[whole])
            b, times = b[~whole], times[~whole]
            n = packed[a].shape[1]
            ax, ay, am = x[a, :n, None], y[a, :n, None], m[a, :n]
            first, last = _cut(radii, np.stack([ax, ay, ax, ay]), box[:, b][:, None])
            np.add.at(since, last, am[:, None] * (times * held[b]))
            line, block = np.nonzero(first < last)
            first, last = first[line, block], last[line, block]
            for r in range(first.min(initial=len(radii)), last.max(initial=0)):
                open_ones = np.flatnonzero((first <= r) & (r < last))
                for begin in range(0, len(open_ones), LINES):
                    part = open_ones[begin : begin + LINES]
                    to, of = block[part], line[part]
                    dx, dy = ax[of] - x[b[to]], ay[of] - y[b[to]]
                    near = np.sqrt(dx * dx + dy * dy) <= radii[r]
                    at[r] += (am[of] * times[to]) @ np.where(near, m[b[to]], 0).sum(axis=1)
    pairs = np.cumsum(since)[:-1] + at
    return pa.table({"set": pa.repeat(blocks["set"][0], len(radii)), "d": pa.array(radii), "pairs": pa.array(pairs)})


def count_close_pairs(locations: DataFrame, radii: DataFrame) -> DataFrame:
    """Ordered pairs of rows within each radius, every row with itself included: set, d, pairs.

    `locations` has set (a name, never null), x, y (finite) and m, the number of rows there, one row for each set and
    place; only rows of one set pair. `radii` has a double column d; null and negative ones match nothing. A set and radius
    without pairs has no row. The distinct radii travel as one array, so they should fit a row.
    """
    blocks = cut_lineage(location_blocks(locations))
    every = F.broadcast(radii.where("d >= 0").agg(F.sort_array(F.collect_set("d")).alias("radii")))
    largest = blocks.groupBy("set").count().agg(F.max("count")).first()[0] or 0
    pages = max(PAGES, math.ceil(largest / PAGE))
    dealt = blocks.withColumn("page", F.pmod(F.xxhash64("slab", "run"), F.lit(pages))).join(every)
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)).cast("array<bigint>")))
    met = met.withColumns({"low": F.least("page", "other"), "high": F.greatest("page", "other")})
    counted = met.groupBy("set", "low", "high").applyInArrow(_meet, "set string, d double, pairs bigint")
    return counted.groupBy("set", "d").agg(F.sum("pairs").alias("pairs")).where("pairs > 0")

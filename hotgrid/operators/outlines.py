"""Convex outlines of groups of places, and what lies inside them.

Coordinates are whole numbers (millionths of a degree), so turns, areas and containment are exact. Outlines are drawn in
two steps: each strip of a group gives its own outline, and the outline of their corners is that of the group.
To find what lies inside, an outline is cut upright at its corners into slices with one edge below and one above, so a
place is compared with two edges, however many corners the outline has.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.joins import range_join
from hotgrid.session import cut_lineage

#: Width of a strip. A strip keeps its lowest and highest place at every x, so its rows are bounded too.
STRIP = 1 << 12


def corners(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Corners of the smallest convex shape around places, counter-clockwise from the one with the smallest x, then y."""
    places = sorted(set(places))
    if len(places) < 3:
        return places

    def half(places):
        kept = []
        for x, y in places:
            while len(kept) > 1:
                (ax, ay), (bx, by) = kept[-2:]
                if (bx - ax) * (y - ay) - (by - ay) * (x - ax) > 0:
                    break
                kept.pop()
            kept.append((x, y))
        return kept[:-1]

    return half(places) + half(places[::-1])


def _drawn(keys: list[str]) -> Callable[[pa.Table], pa.Table]:
    def draw(group: pa.Table) -> pa.Table:
        kept = corners(list(zip(group["px"].to_pylist(), group["py"].to_pylist())))
        columns = [pa.array(group[key].to_pylist()[:1] * len(kept), group[key].type) for key in keys]
        return pa.table([pa.array(range(len(kept)), pa.int32()), *columns, *(pa.array(c, pa.int64()) for c in zip(*kept))], names=["place", *keys, "px", "py"])

    return draw


def outlines(places: DataFrame, keys: list[str]) -> DataFrame:
    """The outline of each group of places: keys, outline (array of corners px, py) and doubled_area.

    `places` has the keys and whole-number px and py. A single place and a line are outlines too, with no area.
    """
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in places.select(*keys).schema)
    schema = f"place int, {types}, px bigint, py bigint"
    ends = places.groupBy(*keys, "px").agg(F.min("py").alias("low"), F.max("py").alias("high"))
    ends = ends.select(*keys, "px", F.explode(F.array("low", "high")).alias("py"), F.floor(F.col("px") / STRIP).alias("strip"))
    strips = ends.groupBy(*keys, "strip").applyInArrow(_drawn(keys), schema)
    found = strips.groupBy(*keys).applyInArrow(_drawn(keys), schema)
    listed = F.transform(F.sort_array(F.collect_list(F.struct("place", "px", "py"))), lambda c: F.struct(c["px"].alias("px"), c["py"].alias("py")))
    shapes = found.groupBy(*keys).agg(listed.alias("outline"))
    return shapes.withColumn("doubled_area", F.aggregate(_edges(), F.lit(0).cast("bigint"), lambda total, e: total + _turn(e["a"], e["b"], F.col("outline")[0])))


def _edges() -> Column:
    """Edges of an outline: structs of the corners a and b."""
    outline = F.col("outline")
    following = F.concat(F.slice(outline, 2, F.size(outline)), F.slice(outline, 1, 1))
    return F.zip_with(outline, following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _turn(a: Column, b: Column, c: Column) -> Column:
    """Positive if c lies to the left of the way from a to b, 0 on its line."""
    return (b["px"] - a["px"]) * (c["py"] - a["py"]) - (b["py"] - a["py"]) * (c["px"] - a["px"])


def slices(outline: list[tuple[int, int]]) -> list[tuple[int, ...]]:
    """Cut an outline at its corners: first and last x of each slice, then both ends of the edge below and of the one above.

    Each whole x of the outline is in one slice. Edges run towards larger x.
    """
    ring = [tuple(corner) for corner in outline]
    edges = list(zip(ring, ring[1:] + ring[:1]))
    below = [(a, b) for a, b in edges if a[0] < b[0]]
    above = [(b, a) for a, b in edges if a[0] > b[0]][::-1]
    ends, found, low, high = sorted({x for x, _ in ring}), [], 0, 0
    for x, following in zip(ends, ends[1:]):
        low, high = low + (below[low][1][0] <= x), high + (above[high][1][0] <= x)
        found.append((x, following - 1, *below[low][0], *below[low][1], *above[high][0], *above[high][1]))
    # The last x holds a corner or an upright edge, between level edges.
    x = ends[-1]
    bottom, top = (end(cy for cx, cy in ring if cx == x) for end in (min, max))
    return [*found, (x, x, x, bottom, x + 1, bottom, x, top, x + 1, top)]


_SLICE = ("first", "last", "ax", "ay", "bx", "by", "cx", "cy", "dx", "dy")


def inside_outlines(shapes: DataFrame, places: DataFrame) -> DataFrame:
    """Pairs of an outline and a place inside it or on its edge.

    They have the columns of `shapes` but the outline itself, and those of `places`: px, py and others named unlike the outlines'.
    """
    cut = F.udf(slices, f"array<struct<{', '.join(f'slice_{name}: bigint' for name in _SLICE)}>>")
    others = [name for name in shapes.columns if name != "outline"]
    sliced = cut_lineage(shapes.select(*others, F.inline(cut("outline"))))
    ends = {"box_x1": F.col("slice_first"), "box_y1": F.least("slice_ay", "slice_by"), "box_x2": F.col("slice_last"), "box_y2": F.greatest("slice_cy", "slice_dy")}
    boxed = sliced.withColumns({name: end.cast("double") for name, end in ends.items()})
    at = places.withColumns({"at_x": F.col("px").cast("double"), "at_y": F.col("py").cast("double")})
    met = range_join(boxed, at, rect_cols=("box_x1", "box_y1", "box_x2", "box_y2"), point_cols=("at_x", "at_y"))
    a, b, c, d = (F.struct(F.col(f"slice_{end}x").alias("px"), F.col(f"slice_{end}y").alias("py")) for end in "abcd")
    here = F.struct("px", "py")
    return met.where((_turn(a, b, here) >= 0) & (_turn(c, d, here) <= 0)).select(*others, *places.columns)

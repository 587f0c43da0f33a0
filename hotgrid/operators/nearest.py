"""Find the nearest places to many locations, however far away they are.

Locations and places are gathered in tiles, of which only the box around their contents counts. The search starts from
the largest tiles of both and goes down step by step to smaller ones, leaving out place tiles that can't hold any of the
nearest places: the k-th place is at most as far as the far corners of tiles with k places in all. So a tile of locations
meets a few tiles of places at each step, wherever it lies and however uneven they are, and neighbours share all but the last steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.operators.filters import euclidean
from hotgrid.operators.joins import tile_index
from hotgrid.operators.ranking import top_k_per_group
from hotgrid.session import cut_lineage

#: Edge of the smallest tiles, in coordinate units, and how many places a square four tiles wide should hold.
TILE, CROWD = 2.0**-14, 4
#: Tiles of each step are 2**_BITS times as wide as those of the next.
_BITS = 2
_SIDES = ("x_lo", "x_hi", "y_lo", "y_hi")


def _tiled(rows: DataFrame, name: str, tile: float) -> DataFrame:
    return rows.withColumns({f"{name}x": tile_index(F.col("x"), tile), f"{name}y": tile_index(F.col("y"), tile)})


def _boxes(rows: DataFrame, name: str) -> DataFrame:
    """The box around the rows of each tile, and their number."""
    box = [F.min("x").alias("x_lo"), F.max("x").alias("x_hi"), F.min("y").alias("y_lo"), F.max("y").alias("y_hi")]
    return rows.groupBy(f"{name}x", f"{name}y").agg(*box, F.count("*").alias("n"))


def _gap(axis: str) -> Column:
    """Least distance of two boxes along an axis."""
    apart = F.greatest(F.col(f"{axis}_lo") - F.col(f"q{axis}_hi"), F.col(f"q{axis}_lo") - F.col(f"{axis}_hi"))
    return F.greatest(apart, F.lit(0.0))


def _reach(axis: str) -> Column:
    """Greatest distance of two boxes along an axis."""
    return F.greatest(F.col(f"{axis}_hi") - F.col(f"q{axis}_lo"), F.col(f"q{axis}_hi") - F.col(f"{axis}_lo"))


def gathered(asked: DataFrame, step: int, above: int) -> DataFrame:
    """Location tiles of a step (cqx, cqy) with the box around their contents and their tile at a step above (qx, qy)."""
    own = [F.shiftright(c, _BITS * step).alias(f"c{c}") for c in ("qx", "qy")]
    outer = [F.shiftright(c, _BITS * above).alias(c) for c in ("qx", "qy")]
    box = [(F.min if side.endswith("lo") else F.max)(f"q{side}").alias(f"q{side}") for side in _SIDES]
    return asked.groupBy(*own, *outer).agg(*box)


def _nearest_tiles(asked: DataFrame, leaves: DataFrame, k: int) -> DataFrame:
    """Pairs (qx, qy, px, py) of a location tile and a place tile that may hold one of its k nearest places."""
    widest = leaves.agg(F.max(F.greatest(F.abs("px"), F.abs("py")))).first()[0] or 0
    steps = -(-int(widest).bit_length() // _BITS)
    # At the top, only the sign of a place tile's index is left.
    ends = F.array(F.lit(-1).cast("bigint"), F.lit(0).cast("bigint"))
    kept = gathered(asked, steps, steps).select("qx", "qy").withColumn("px", F.explode(ends)).withColumn("py", F.explode(ends))
    tile = Window.partitionBy("cqx", "cqy")
    above = steps
    for step in range(steps, -1, -1):
        own = [F.shiftright(c, _BITS * step).alias(f"c{c}") for c in ("px", "py")]
        outer = [F.shiftright(c, _BITS * min(step + 1, steps)).alias(c) for c in ("px", "py")]
        box = [F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"), F.min("y_lo").alias("y_lo"), F.max("y_hi").alias("y_hi")]
        below = leaves.groupBy(*own, *outer).agg(*box, F.sum("n").alias("n"))
        # Location tiles are a step smaller than place tiles, which keeps the bounds tight.
        asking, above = gathered(asked, max(step - 1, 0), above), max(step - 1, 0)
        met = kept.join(below, ["px", "py"]).join(asking, ["qx", "qy"]).withColumns({"near": euclidean(_gap("x"), _gap("y")), "far": euclidean(_reach("x"), _reach("y"))})
        so_far = F.sum("n").over(tile.orderBy("far", "cpx", "cpy"))
        met = met.withColumn("enough", F.when(so_far >= k, F.col("far"))).withColumn("bound", F.min("enough").over(tile))
        # The bound is widened by some rounding units; without k places in all, every tile stays.
        likely = met.where(F.col("bound").isNull() | (F.col("near") <= F.col("bound") * (1 + 1e-12)))
        kept = likely.select(*(F.col(f"c{c}").alias(c) for c in ("qx", "qy", "px", "py")))
    return kept


def choose_tile(places: DataFrame, smallest: float = TILE, crowd: int = CROWD) -> float:
    """A quarter of the widest square in which a place has at most about ``crowd`` places around it.

    So a location has few places to look through, and there are no more location tiles than places call for.
    """
    tiles = _tiled(places, "p", smallest).groupBy("px", "py").agg(F.count("*").alias("n"))
    wider = tiles.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(15))))
    sums = wider.groupBy("step", F.expr("shiftright(px, step)"), F.expr("shiftright(py, step)")).agg(F.sum("n").cast("double").alias("n"))
    fitting = sums.groupBy("step").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("around")).where(F.col("around") <= crowd)
    return smallest * 2.0 ** max((fitting.agg(F.max("step")).first()[0] or 0) - 2, 0)


def nearest_places(locations: DataFrame, places: DataFrame, k: int = 3, tile: float | None = None) -> DataFrame:
    """The k nearest places of each location: x, y, rank, point_id, distance.

    ``locations`` has distinct x, y, and ``places`` distinct point_id with x, y. Equal distances go by point_id.
    With fewer than k places, every location gets them all.
    """
    # Of places at one spot, only the first k can be among the nearest.
    places = cut_lineage(top_k_per_group(places.select("point_id", "x", "y"), ["x", "y"], k, [F.col("point_id").asc()]).drop("rank"))
    tile = tile or choose_tile(places)
    locations, places = _tiled(locations, "q", tile), _tiled(places, "p", tile)
    asked = cut_lineage(_boxes(locations, "q").drop("n").withColumnsRenamed({side: f"q{side}" for side in _SIDES}))
    tiles = _nearest_tiles(asked, cut_lineage(_boxes(places, "p")), k)
    known = tiles.join(places, ["px", "py"]).groupBy("qx", "qy").agg(F.collect_list(F.struct("point_id", "x", "y")).alias("known"))
    # Each location looks through its tile's few places by itself, so no pairs are written or sorted.
    distance = F.transform("known", lambda p: F.struct(euclidean(F.col("x") - p["x"], F.col("y") - p["y"]).alias("distance"), p["point_id"].alias("point_id")))
    best = locations.join(known, ["qx", "qy"]).select("x", "y", F.posexplode(F.slice(F.array_sort(distance), 1, k)).alias("place", "found"))
    return best.select("x", "y", (F.col("place") + 1).alias("rank"), "found.point_id", "found.distance")

"""Places where pickups crowd together, whatever their shape (density clusters without border points).

Locations are first put into square tiles so small that all locations of a tile are near each other. A tile that is
crowded by itself makes all its locations dense, and one whose surroundings hold too little makes none; only
locations in between are counted one by one. Dense locations of one tile always belong together, so
clusters are connected over tiles, whose number is bounded by the density asked for and not by the data.
Blocks of tiles, each with the tiles around it, are searched as a whole (:mod:`hotgrid.operators.crowds`), so no pairs of locations are built.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.text import finite
from hotgrid.operators.crowds import crowded, touching
from hotgrid.operators.joins import tile_index
from hotgrid.operators.regions import cell_key, smallest_labels
from hotgrid.session import cut_lineage

#: Tile edge as a share of the radius: the diagonal stays below the radius, and a radius spans two tiles at most.
_EDGE = 0.7
_REACH = 2
#: Tiles along the side of a block.
_BLOCK = 8


def _block(tile: Column) -> Column:
    return F.floor(tile / _BLOCK)


def _in_blocks(placed: DataFrame) -> DataFrame:
    """Each location once for every block (bx, by) that holds its tile or one within reach."""
    for axis in "xy":
        ends = F.array(*(_block(F.col(f"t{axis}") + reach) for reach in (-_REACH, _REACH)))
        placed = placed.withColumn(f"b{axis}", F.explode(F.array_distinct(ends)))
    return placed


def _crowded_of_block(radius: float, wanted: int) -> Callable[[pa.Table], pa.Table]:
    def find(block: pa.Table) -> pa.Table:
        x, y, m, asked = (block[name].to_numpy() for name in ("x", "y", "m", "asked"))
        return block.select(["x", "y", "m", "tx", "ty"]).take(pa.array(crowded(x, y, m, asked, radius, wanted)))

    return find


def dense_locations(locations: DataFrame, radius: float, share: int) -> DataFrame:
    """Locations (x, y, m, tx, ty) with at least one in ``share`` of all rows within the radius; tx and ty number their tile.

    ``locations`` has distinct x, y and m, the number of rows there. It is read more than once.
    """
    edge = radius * _EDGE
    spread = F.sequence(F.lit(-_REACH), F.lit(_REACH))
    placed = locations.select("x", "y", "m", tile_index(F.col("x"), edge).alias("tx"), tile_index(F.col("y"), edge).alias("ty"))
    wanted = -(-(locations.agg(F.sum("m")).first()[0] or 0) // share)
    tiles = placed.groupBy("tx", "ty").agg(F.sum("m").alias("own"))
    sent = tiles.withColumn("dx", F.explode(spread)).withColumn("dy", F.explode(spread))
    around = sent.groupBy((F.col("tx") + F.col("dx")).alias("tx"), (F.col("ty") + F.col("dy")).alias("ty")).agg(F.sum("own").alias("around"))
    judged = cut_lineage(tiles.join(around, ["tx", "ty"]).where(F.col("around") >= wanted).select("tx", "ty", (F.col("own") >= wanted).alias("sure")))
    unsure = judged.where("not sure")
    sure = placed.join(judged.where("sure"), ["tx", "ty"], "left_semi")
    blocks = unsure.select(_block(F.col("tx")).alias("bx"), _block(F.col("ty")).alias("by")).distinct()
    met = _in_blocks(placed).join(blocks, ["bx", "by"], "left_semi").join(unsure.withColumn("open", F.lit(True)), ["tx", "ty"], "left")
    own = F.col("open").isNotNull() & (_block(F.col("tx")) == F.col("bx")) & (_block(F.col("ty")) == F.col("by"))
    found = met.select("bx", "by", "x", "y", "m", "tx", "ty", own.alias("asked")).groupBy("bx", "by").applyInArrow(
        _crowded_of_block(radius, wanted), "x double, y double, m bigint, tx bigint, ty bigint"
    )
    return sure.select("x", "y", "m", "tx", "ty").union(found)


def _links_of_block(radius: float) -> Callable[[tuple, pa.Table], pa.Table]:
    ahead = [(dx, dy) for dx in range(_REACH + 1) for dy in range(-_REACH, _REACH + 1) if (dx, dy) > (0, 0)]

    def find(key: tuple, block: pa.Table) -> pa.Table:
        tiles = np.stack([block[name].to_numpy() for name in ("tx", "ty")], axis=1)
        order = np.lexsort(tiles.T)
        names, starts = np.unique(tiles[order][:, ::-1], axis=0, return_index=True)
        places = np.stack([block[name].to_numpy() for name in "xy"], axis=1)[order]
        held = {(tx, ty): part for (ty, tx), part in zip(names.tolist(), np.split(places, starts[1:]))}
        own = [tile for tile in held if tuple(t // _BLOCK for t in tile) == tuple(k.as_py() for k in key)]
        pairs = [((tx, ty), (tx + dx, ty + dy)) for tx, ty in own for dx, dy in ahead if (tx + dx, ty + dy) in held]
        links = [(*a, *b) for a, b in pairs if touching(held[a], held[b], radius)]
        return pa.table([pa.array([link[i] for link in links], pa.int64()) for i in range(4)], names=["ax", "ay", "bx", "by"])

    return find


def stands(locations: DataFrame, radius: float, share: int) -> DataFrame:
    """Dense locations with their cluster: x, y, pickups, stand_x, stand_y, stand_pickups.

    Two dense locations within the radius belong to one stand, named by its smallest location. Tiles are keyed as in
    :func:`hotgrid.operators.regions.cell_key`, so coordinates may be up to about 700,000 radii.
    """
    known = locations.where(finite(F.col("x")) & finite(F.col("y")))
    dense = cut_lineage(dense_locations(known, radius, share))
    links = _in_blocks(dense.select("x", "y", "tx", "ty")).groupBy("bx", "by").applyInArrow(_links_of_block(radius), "ax bigint, ay bigint, bx bigint, by bigint")
    links = links.select(cell_key(F.col("ax"), F.col("ay"), F.lit(0)).alias("v"), cell_key(F.col("bx"), F.col("by"), F.lit(0)).alias("u"))
    dense = dense.select("x", "y", "m", cell_key(F.col("tx"), F.col("ty"), F.lit(0)).alias("tile"))
    labels = smallest_labels(dense.select(F.col("tile").alias("v")).distinct(), links)
    labelled = dense.join(labels.withColumnRenamed("v", "tile"), "tile")
    named = labelled.groupBy("l").agg(F.min(F.struct("x", "y")).alias("first"), F.sum("m").alias("stand_pickups"))
    return labelled.join(named, "l").select(
        "x", "y", F.col("m").alias("pickups"), F.col("first.x").alias("stand_x"), F.col("first.y").alias("stand_y"), "stand_pickups"
    )

"""Connected space-time regions of cells.

Two cells are linked when x, y and z each differ by at most 1 (26-connectivity,
no wrap). Cell keys sort like (x, y, z), so the smallest key of a component is the
region's smallest member, which names it.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.operators.components import components
from hotgrid.session import cut_lineage

# Each axis index is shifted by 2^20 and packed in 21 bits, so the BIGINT key
# orders cells exactly as (x, y, z) ascending.
_SHIFT = 1 << 20
_BITS = 21


def cell_key(x: Column, y: Column, z: Column) -> Column:
    """Order-preserving BIGINT key of a cell (each index within +-2^20)."""
    def part(c: Column) -> Column:
        return (c.cast("bigint") + F.lit(_SHIFT))

    return F.shiftleft(part(x), 2 * _BITS) + F.shiftleft(part(y), _BITS) + part(z)


def key_part(key: Column, axis: int) -> Column:
    """Index ``axis`` (0 = x, 1 = y, 2 = z) of a cell key, as INT."""
    shift = (2 - axis) * _BITS
    mask = (1 << _BITS) - 1
    return ((F.shiftright(key, shift).bitwiseAND(F.lit(mask))) - F.lit(_SHIFT)).cast("int")


def cell_links(cells: DataFrame) -> DataFrame:
    """Directed links (v, u) between distinct cells that touch (both directions present)."""
    offsets = [o for o in itertools.product((-1, 0, 1), repeat=3) if o != (0, 0, 0)]
    arr = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"), F.lit(c).alias("dz")) for a, b, c in offsets])
    shifted = cells.select(
        cell_key(F.col("x"), F.col("y"), F.col("z")).alias("v"), "x", "y", "z", F.explode(arr).alias("o")
    ).select(
        "v",
        cell_key(F.col("x") + F.col("o.dx"), F.col("y") + F.col("o.dy"), F.col("z") + F.col("o.dz")).alias("u"),
    )
    keys = cells.select(cell_key(F.col("x"), F.col("y"), F.col("z")).alias("u"))
    return shifted.join(keys, "u", "inner").select("v", "u")


def smallest_labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each distinct node v the smallest node l that it is connected with, itself if it has no link (v, u)."""
    found = components(links.select(F.col("v").alias("a"), F.col("u").alias("b")))
    return nodes.join(found.withColumnRenamed("node", "v"), "v", "left").select("v", F.coalesce("root", "v").alias("l"))


def connected_regions(cells: DataFrame) -> DataFrame:
    """Label each cell with its region's smallest member and the region's size.

    ``cells`` holds distinct (x, y, z). Returns x, y, z, region_x, region_y,
    region_z, cells.
    """
    cells = cut_lineage(cells)
    labels = smallest_labels(cells.select(cell_key(F.col("x"), F.col("y"), F.col("z")).alias("v")), cell_links(cells))
    sizes = labels.groupBy("l").agg(F.count(F.lit(1)).alias("cells"))
    out = labels.join(sizes, "l")
    return out.select(
        key_part(F.col("v"), 0).alias("x"),
        key_part(F.col("v"), 1).alias("y"),
        key_part(F.col("v"), 2).alias("z"),
        key_part(F.col("l"), 0).alias("region_x"),
        key_part(F.col("l"), 1).alias("region_y"),
        key_part(F.col("l"), 2).alias("region_z"),
        F.col("cells").cast("bigint"),
    )

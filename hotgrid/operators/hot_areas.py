"""Find the hottest rectangles of a grid, whatever their size, by the spatial scan statistic (Kulldorff, 1997).

Events are counted by cell first. Running sums over the grid then give the count of any rectangle from its four corners,
so all rectangles are scored in one pass. Their number depends on the grid alone: about 2.9 million for 81 x 41 cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotgrid.session import cut_lineage

SIDES = ("x_from", "x_to", "y_from", "y_to")


def corner_sums(counts: DataFrame, x: tuple[int, int], y: tuple[int, int]) -> DataFrame:
    """For each x and y of the grid, and one before the first: how many events lie at or below both."""
    along = [F.explode(F.sequence(F.lit(low - 1), F.lit(high))).alias(name) for name, (low, high) in (("x", x), ("y", y))]
    corners = counts.sparkSession.range(1).select("id", along[0]).select("x", along[1])
    column = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("x").orderBy("y"))
    columns = corners.join(counts, ["x", "y"], "left").select("x", "y", column.alias("n"))
    return columns.select("x", "y", F.sum("n").over(Window.partitionBy("y").orderBy("x")).alias("n"))


def hottest_areas(counts: DataFrame, x: tuple[int, int], y: tuple[int, int], top: int = 10) -> DataFrame:
    """The `top` hottest rectangles without a common cell: rank, x_from, x_to, y_from, y_to, events, expected, score.

    `counts` has x, y and n, one row for each cell with events; `x` and `y` are the grid's first and last cells. The
    score is the log likelihood ratio of more events inside than an even spread would bring. Ties go to the smallest
    x_from, then y_from, x_to and y_to. Without events there is no area.
    """
    sums = cut_lineage(corner_sums(counts, x, y))
    total = sums.agg(F.max("n")).first()[0]
    left, right = sums.alias("a"), sums.alias("b")
    strips = left.join(right, "y").where("a.x < b.x").selectExpr("a.x + 1 AS x_from", "b.x AS x_to", "y", "b.n - a.n AS n")
    areas = strips.alias("a").join(strips.alias("b"), ["x_from", "x_to"]).where("a.y < b.y")
    areas = areas.selectExpr("x_from", "x_to", "a.y + 1 AS y_from", "b.y AS y_to", "b.n - a.n AS events")

    whole, n, e = F.lit(float(total)), F.col("events"), F.col("expected")
    cells = (F.col("x_to") - F.col("x_from") + 1) * (F.col("y_to") - F.col("y_from") + 1)
    outside = F.when(n < whole, (whole - n) * F.ln((whole - n) / (whole - e))).otherwise(0.0)
    scored = areas.withColumn("expected", whole * cells / ((x[1] - x[0] + 1) * (y[1] - y[0] + 1))).where(n > e)
    left_over = cut_lineage(scored.withColumn("score", n * F.ln(n / e) + outside))

    found = []
    while len(found) < top and (best := left_over.orderBy(F.desc("score"), "x_from", "y_from", "x_to", "y_to").first()):
        found.append((len(found) + 1, *best))
        apart = [F.col(f"{axis}_to") < best[f"{axis}_from"] for axis in "xy"] + [F.col(f"{axis}_from") > best[f"{axis}_to"] for axis in "xy"]
        left_over = left_over.where(apart[0] | apart[1] | apart[2] | apart[3])
    schema = "rank int, " + ", ".join(f"{side} int" for side in SIDES) + ", events bigint, expected double, score double"
    return counts.sparkSession.createDataFrame(found, schema)

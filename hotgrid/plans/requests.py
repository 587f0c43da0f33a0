"""Batch execution of submitted spatial requests.

Each requests row names a task (rangequery, distancequery, rangejoinquery or
distancejoinquery, any letter case) and its parameters as text. All requests
are answered together: the single-location requests become probe rectangles
in one tiled range join against the points, the range-join requests share one
join count, and the distance-join requests are counted together by a tree of
counts, exactly at any radius. Invalid requests are recorded, not raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotgrid.functions.text import MAX_DOUBLE, coordinate, finite, parse_number
from hotgrid.operators.filters import euclidean
from hotgrid.operators.joins import range_join
from hotgrid.operators.pair_tree import count_close_pairs
from hotgrid.plans.points import containment_count
from hotgrid.session import cut_lineage
from hotgrid.sources.sinks import output_root, write_parquet
from hotgrid.sources.tables import load_table, point_locations, read_rectangles

TASKS = ("rangequery", "distancequery", "rangejoinquery", "distancejoinquery")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``kind`` (lower-cased known task or NULL), decoded parameters and ``status``."""
    kind = F.lower(F.col("task"))
    rx1, ry1, rx2, ry2 = (coordinate(F.col("rectangle"), i) for i in range(4))
    cx, cy = coordinate(F.col("location"), 0), coordinate(F.col("location"), 1)
    d = parse_number(F.col("distance"))
    out = requests.select(
        "request_id",
        "task",
        F.when(kind.isin(*TASKS), kind).alias("kind"),
        rx1.alias("rx1"), ry1.alias("ry1"), rx2.alias("rx2"), ry2.alias("ry2"),
        cx.alias("cx"), cy.alias("cy"), d.alias("d"),
    )
    rect_ok = finite(F.col("rx1")) & finite(F.col("ry1")) & finite(F.col("rx2")) & finite(F.col("ry2"))
    loc_ok = finite(F.col("cx")) & finite(F.col("cy"))
    d_ok = finite(F.col("d"))
    k = F.col("kind")
    ok = (
        F.when(k == "rangequery", rect_ok)
        .when(k == "distancequery", loc_ok & d_ok)
        .when(k == "rangejoinquery", F.lit(True))
        .when(k == "distancejoinquery", d_ok)
        .otherwise(F.lit(False))
    )
    return out.withColumn("status", F.when(F.coalesce(ok, F.lit(False)), F.lit("ok")).otherwise(F.lit("invalid")))


def _probes(parsed: DataFrame) -> DataFrame:
    """Probe rectangles of valid single-location requests (negative radii match nothing)."""
    ok = parsed.where(F.col("status") == "ok")
    ranges = ok.where(F.col("kind") == "rangequery").select(
        "request_id", "kind", F.col("rx1").alias("x1"), F.col("ry1").alias("y1"), F.col("rx2").alias("x2"),
        F.col("ry2").alias("y2"), "cx", "cy", "d",
    )
    pad = F.col("d") * F.lit(1 + 1e-9) + F.lit(1e-9) * (F.abs(F.col("cx")) + F.abs(F.col("cy")) + F.lit(1.0))
    circles = ok.where((F.col("kind") == "distancequery") & (F.col("d") >= 0)).select(
        "request_id", "kind",
        *(F.greatest(F.col(c) - pad, F.lit(-MAX_DOUBLE)).alias(n) for c, n in (("cx", "x1"), ("cy", "y1"))),
        *(F.least(F.col(c) + pad, F.lit(MAX_DOUBLE)).alias(n) for c, n in (("cx", "x2"), ("cy", "y2"))),
        "cx", "cy", "d",
    )
    return ranges.unionByName(circles)


def _matches(probes: DataFrame, points: DataFrame) -> DataFrame:
    """(probe, point row) pairs under each request's own rule."""
    pairs = range_join(probes, points, corners="ordered", point_cols=("px", "py"))
    inside_circle = euclidean(F.col("px") - F.col("cx"), F.col("py") - F.col("cy")) <= F.col("d")
    return pairs.where((F.col("kind") == "rangequery") | inside_circle)


def run_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match count (or status invalid) for every request; writes a count report per valid request.

    Reports go to ``<out>/reports/request_id=<id>/`` as two-line headerless
    CSV (the task as typed, then the count); the status table goes to
    ``<out>/requests``. Both are overwritten on rerun.
    """
    out_dir = out_dir or output_root(spark) + "/run_requests"
    parsed = parse_requests(load_table(spark, tables_dir, "requests"))
    pts = point_locations(load_table(spark, tables_dir, "points"))
    # Every request kind counts over the same point locations: decode and reduce them once.
    locs = cut_lineage(pts.groupBy("x", "y").agg(F.count(F.lit(1)).alias("m")))
    probe_locs = locs.select(F.col("x").alias("px"), F.col("y").alias("py"), "m")

    single = _matches(_probes(parsed), probe_locs).groupBy("request_id").agg(F.sum("m").alias("single_count"))

    areas = read_rectangles(load_table(spark, tables_dir, "areas"))
    join_total = containment_count(areas, locs).select(F.col("count").alias("range_join_count"))

    radii = parsed.where((F.col("status") == "ok") & (F.col("kind") == "distancejoinquery")).select("d").distinct()
    pair_table = count_close_pairs(locs.withColumn("set", F.lit("")), radii).select("d", F.col("pairs").alias("pair_count"))

    result = (
        parsed.join(single, "request_id", "left")
        .crossJoin(F.broadcast(join_total))
        .join(pair_table, "d", "left")
    )
    k = F.col("kind")
    count = (
        F.when(F.col("status") != "ok", F.lit(None))
        .when(k.isin("rangequery", "distancequery"), F.coalesce(F.col("single_count"), F.lit(0)))
        .when(k == "rangejoinquery", F.col("range_join_count"))
        .when(k == "distancejoinquery", F.coalesce(F.col("pair_count"), F.lit(0)))
    )
    table = result.select("request_id", "task", "status", count.cast("bigint").alias("match_count"))
    written = write_parquet(table, out_dir + "/requests")
    reports = written.where(F.col("status") == "ok").select(
        "request_id",
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("pos"), F.col("task").alias("line")),
                F.struct(F.lit(1).alias("pos"), F.col("match_count").cast("string").alias("line")),
            )
        ),
    )
    (
        reports.repartition("request_id")
        .sortWithinPartitions("request_id", "pos")
        .select("request_id", "line")
        .write.mode("overwrite")
        .partitionBy("request_id")
        .option("header", "false")
        .csv(out_dir + "/reports")
    )
    return written


def request_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, point_id) for every point row matching a valid range or distance request."""
    parsed = parse_requests(load_table(spark, tables_dir, "requests"))
    pts = point_locations(load_table(spark, tables_dir, "points"), "point_id").select(
        "point_id", F.col("x").alias("px"), F.col("y").alias("py")
    )
    return _matches(_probes(parsed), pts).select("request_id", "point_id")

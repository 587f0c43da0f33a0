"""Space-time hot-spot jobs over taxi pickups.

Pickups with a usable point and time are binned to 0.01 degree x 0.01 degree x
one day cells, clipped to a grid, counted per cell, and scored with Getis-Ord
Gi*. The trips are scanned once per job and reduced by a partial aggregation;
every later step works on at most one row per grid cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hotgrid.operators import cells as C
from hotgrid.operators.hot_areas import hottest_areas
from hotgrid.operators.ranking import rank_all, score_order, top_k, top_k_per_group
from hotgrid.operators.regions import connected_regions
from hotgrid.operators.revisions import list_changes, published_counts, versions
from hotgrid.operators.significance import step_up, upper_tail
from hotgrid.operators.trends import mann_kendall
from hotgrid.session import cut_lineage
from hotgrid.sources.sinks import output_root, write_csv
from hotgrid.sources.tables import load_table, read_trips, trip_ends

HOT_K = 50
# Gi* at or above the two-sided 5% normal critical value marks a significant hot cell.
HOT_THRESHOLD = 1.96
# Grid definitions that pickups are binned for in one pass over the trips.
GRIDS_PER_PASS = 500


def pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a usable pickup point and time: trip_id, ts, x, y."""
    return read_trips(load_table(spark, tables_dir, "trips"))


def trip_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Every usable pickup binned to its cell (trip_id, x, y, z), not clipped."""
    return C.bin_cells(pickups(spark, tables_dir), grid.step, grid.time_axis).select("trip_id", "x", "y", "z")


def clip_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Binned pickups whose cell lies inside the grid (bounds inclusive)."""
    return C.clip_cells(trip_cells(spark, tables_dir, grid), grid)


def cell_counts(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Pickups per occupied cell of the grid: x, y, z, n."""
    return C.cell_counts(clip_cells(spark, tables_dir, grid))


def grid_moments(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """One row: cells (N), total, mean and population sd of per-cell counts over all N cells."""
    return C.grid_moments(cell_counts(spark, tables_dir, grid), grid)


def neighborhood_sums(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Per occupied cell: w occupied cells in its 3x3x3 block and t their total pickups."""
    return C.neighborhood_sums(cell_counts(spark, tables_dir, grid)).select("x", "y", "z", "w", "t")


def cell_neighbors(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Ordered pairs of occupied cells in each other's 3x3x3 block, each with itself."""
    return C.cell_neighbors(cell_counts(spark, tables_dir, grid))


def gi_star(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, weights: str = "occupied") -> DataFrame:
    """Gi* of every occupied cell: x, y, z, n, w, t, g."""
    scored = C.gi_star(cell_counts(spark, tables_dir, grid), grid, weights=weights)
    return scored.select("x", "y", "z", "n", "w", "t", "g")


def gi_star_grid_weights(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Gi* of every occupied cell with the standard weights that count empty neighbours."""
    return gi_star(spark, tables_dir, grid, weights="grid")


def gi_star_all_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Standard Gi* for every cell of the grid, empty cells included: x, y, z, n, g."""
    return C.gi_star_all_cells(cell_counts(spark, tables_dir, grid), grid)


def ranked_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Every occupied cell with its rank: g descending, ties by x, y, z, NULL scores last."""
    scored = gi_star(spark, tables_dir, grid).select("x", "y", "z", "g")
    return rank_all(scored, score_order()).select("x", "y", "z", "rank", "g")


def hot_cells(scored: DataFrame, k: int = HOT_K) -> DataFrame:
    """The k highest-scoring cells with rank: rank, x, y, z, g."""
    return top_k(scored.select("x", "y", "z", "g"), k, score_order()).select("rank", "x", "y", "z", "g")


def hot_cells_with_scores(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """The k hottest occupied cells with rank and Gi* score."""
    return hot_cells(gi_star(spark, tables_dir, grid), k)


def significant_hot_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, false_finds: float = 0.05) -> DataFrame:
    """Cells of the grid that are hot beyond chance although all are tested: x, y, z, n, g, p.

    p is the chance of so high a score, or a higher one, in a cell like any other. At most the given share of the cells returned is
    expected to be there by chance.
    """
    scored = gi_star_all_cells(spark, tables_dir, grid).where("g is not null").withColumn("p", upper_tail(F.col("g")))
    return step_up(scored, "p", grid.cells, false_finds, ["x", "y", "z"])


def cold_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """The k occupied cells with the lowest (non-NULL) Gi* score."""
    scored = gi_star(spark, tables_dir, grid).where(F.col("g").isNotNull()).select("x", "y", "z", "g")
    return top_k(scored, k, score_order(ascending=True)).select("rank", "x", "y", "z", "g")


def grid_named(spark: SparkSession, tables_dir: str, name: str) -> C.Grid:
    """The grid definition with this name from the grids table (a small parameter table)."""
    row = load_table(spark, tables_dir, "grids").where(F.col("name") == name).limit(1).first()
    if row is None:
        raise ValueError(f"no grid named {name!r}")
    return C.Grid.from_extent(
        row["x_min"], row["x_max"], row["y_min"], row["y_max"], row["step"], row["time_axis"], row["z_min"], row["z_max"]
    )


def hot_cells_day_of_year(spark: SparkSession, tables_dir: str, k: int = HOT_K) -> DataFrame:
    """The k hottest cells when z is the day of year (grid ``nyc_year``), so months do not fold."""
    return hot_cells_with_scores(spark, tables_dir, grid_named(spark, tables_dir, "nyc_year"), k)


def hot_cells_per_grid(spark: SparkSession, tables_dir: str, k: int = HOT_K) -> DataFrame:
    """The k hottest cells of every grid in the grids table, scored in one plan.

    Grid definitions are parameters: each block of them becomes a literal array
    that every pickup is exploded over, so each pickup is
    binned with each grid's step and time axis and clipped to its bounds inside
    the scan stage, and only per-(grid, cell) partial counts are shuffled.
    Moments, neighbourhood sums and scores are then computed per grid_id.
    """
    grids = C.grid_table_bounds(load_table(spark, tables_dir, "grids"))
    rows = grids.collect()
    blocks = [rows[i : i + GRIDS_PER_PASS] for i in range(0, max(len(rows), 1), GRIDS_PER_PASS)]
    counts = reduce(DataFrame.union, (_counts_by_grid(pickups(spark, tables_dir), block) for block in blocks))
    scored = C.gi_star(counts, grids, keys=["grid_id"])
    ranked = top_k_per_group(scored.select("grid_id", "x", "y", "z", "g"), ["grid_id"], k, score_order())
    return ranked.select("grid_id", "rank", "x", "y", "z", "g")


def _counts_by_grid(trips: DataFrame, rows: list[Row]) -> DataFrame:
    """Pickups per cell of each of these grids."""
    fields = ["grid_id", "step", "time_axis", "x_lo", "x_hi", "y_lo", "y_hi", "z_lo", "z_hi"]
    kind = "array<struct<grid_id:bigint,step:double,time_axis:string,x_lo:bigint,x_hi:bigint,y_lo:bigint,y_hi:bigint,z_lo:bigint,z_hi:bigint>>"
    literal = F.array(*[F.struct(*[F.lit(r[f]).alias(f) for f in fields]) for r in rows]).cast(kind)
    p = trips.select("ts", "x", "y", F.explode(literal).alias("grid"))
    binned = p.select(
        F.col("grid.grid_id").alias("grid_id"),
        C.cell_index(F.col("x"), F.col("grid.step")).alias("x"),
        C.cell_index(F.col("y"), F.col("grid.step")).alias("y"),
        C.day_index(F.col("ts"), F.col("grid.time_axis")).alias("z"),
        *(F.col("grid." + c).alias(c) for c in ("x_lo", "x_hi", "y_lo", "y_hi", "z_lo", "z_hi")),
    )
    clipped = binned.where(C.inside_grid(C.column_bounds()))
    return C.cell_counts(clipped, ["grid_id"])


def _hottest_by(pickups: DataFrame, key: str, grid: C.Grid, k: int) -> DataFrame:
    """The k hottest cells of each value of ``key``, every value scored on its own pickups alone."""
    counts = C.cell_counts(C.clip_cells(C.bin_cells(pickups, grid.step, grid.time_axis), grid), [key])
    scored = C.gi_star(counts, grid, keys=[key])
    return top_k_per_group(scored.select(key, "x", "y", "z", "g"), [key], k, score_order()).select(key, "rank", "x", "y", "z", "g")


def hot_cells_per_month(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """The k hottest cells of each calendar month of pickups (``YYYY-MM``), each month scored alone."""
    return _hottest_by(pickups(spark, tables_dir).withColumn("month", F.date_format("ts", "yyyy-MM")), "month", grid, k)


def hot_cells_per_vendor(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """The k hottest cells of each vendor's own pickups, which shows devices that place trips elsewhere than others."""
    return _hottest_by(read_trips(load_table(spark, tables_dir, "trips"), "vendor"), "vendor", grid, k)


def dropoff_hot_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """The k hottest cells by where and when trips end, with the score of the same cell for where trips start.

    Both ends are decoded in one pass over the trips and scored apart. pickup_g is NULL where no trip starts.
    """
    ends = read_trips(trip_ends(load_table(spark, tables_dir, "trips")), "side")
    counts = C.cell_counts(C.clip_cells(C.bin_cells(ends, grid.step, grid.time_axis), grid), ["side"])
    scored = cut_lineage(C.gi_star(counts, grid, keys=["side"]).select("side", "x", "y", "z", "g"))
    hottest = hot_cells(scored.where("side = 'dropoff'"), k)
    starts = scored.where("side = 'pickup'").select("x", "y", "z", F.col("g").alias("pickup_g"))
    return hottest.join(starts, C.CELL, "left").select("rank", "x", "y", "z", "g", "pickup_g")


def hot_cell_trends(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Whether each place of the grid heats up or cools down: x, y, hot_days, s, trend, direction.

    A place's series is its Gi* score on every day, days without pickups included, tested for a trend (Mann-Kendall).
    """
    counts = cut_lineage(cell_counts(spark, tables_dir, grid))
    scored = C.gi_star_all_cells(counts, grid).join(counts.select("x", "y").distinct(), ["x", "y"])
    return mann_kendall(scored, ["x", "y"], "z", "g", HOT_THRESHOLD)


def hot_spots_any_size(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = 10) -> DataFrame:
    """The hottest places of the grid, each a rectangle of cells as large as fits it, over all days.

    Returns rank, x_from, x_to, y_from, y_to, pickups, those expected if all were spread evenly, and the score.
    """
    counts = cell_counts(spark, tables_dir, grid).groupBy("x", "y").agg(F.sum("n").alias("n"))
    return hottest_areas(counts, (grid.x_lo, grid.x_hi), (grid.y_lo, grid.y_hi), k).withColumnRenamed("events", "pickups")


def hot_cell_revisions(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """How the list of the hottest cells changes with every date on which records arrive, late ones included.

    Returns revised_on, x, y, z, change (entered or left) and the cell's rank in the list that has it.
    """
    received = read_trips(load_table(spark, tables_dir, "trips"), "received_at").withColumn("revised_on", F.to_date("received_at"))
    arrived = cut_lineage(C.cell_counts(C.clip_cells(C.bin_cells(received, grid.step, grid.time_axis), grid), ["revised_on"]))
    dates, cell = cut_lineage(versions(arrived, "revised_on")), ["x", "y", "z"]
    scored = C.gi_star(published_counts(arrived, dates, "revised_on", cell), grid, ["version"])
    lists = top_k_per_group(scored.select("version", *cell, "g"), ["version"], k, score_order())
    return list_changes(lists, dates, "revised_on", cell)


def trips_in_hot_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC, k: int = HOT_K) -> DataFrame:
    """Clipped pickup rows that fall in one of the k hottest cells, with that cell's rank."""
    clipped = clip_cells(spark, tables_dir, grid)
    hottest = hot_cells(C.gi_star(C.cell_counts(clipped), grid), k).select("x", "y", "z", "rank")
    # At most k rows, so the broadcast is bounded by the parameter, not the data.
    return clipped.join(F.broadcast(hottest), ["x", "y", "z"], "inner").select("trip_id", "x", "y", "z", "rank")


def significant_cells(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Occupied cells (x, y, z) that are significantly hot."""
    return gi_star(spark, tables_dir, grid).where(F.col("g") >= HOT_THRESHOLD).select("x", "y", "z")


def hot_cell_regions(spark: SparkSession, tables_dir: str, grid: C.Grid = C.NYC) -> DataFrame:
    """Significantly hot cells (g >= 1.96) grouped into 26-connected space-time regions."""
    return connected_regions(significant_cells(spark, tables_dir, grid))


def hot_cell_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None, k: int = HOT_K) -> DataFrame:
    """Write the k hottest cells of one month of pickups as headerless CSV ``x,y,z`` in rank order."""
    out_dir = out_dir or output_root(spark) + "/hot_cell_analysis"
    return write_hot_cells(hot_cells_with_scores(spark, tables_dir, C.NYC, k), out_dir)


def write_hot_cells(ranked: DataFrame, out_dir: str) -> DataFrame:
    """Write ranked cells, a bounded number, as one headerless CSV file ``x,y,z`` in rank order."""
    return write_csv(ranked.orderBy("rank").select("x", "y", "z").coalesce(1), out_dir)

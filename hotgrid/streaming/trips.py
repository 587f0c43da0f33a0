"""Structured Streaming jobs over arriving trip records.

Trip files land in a folder in arrival (``received_at``) order and are read as a
stream with the declared trips schema. Each job keeps its progress and state in
a checkpoint folder, so a restart after a stop resumes from the last committed
batch: no file is read twice and none is skipped. Sinks are written per batch
id (overwriting that batch's folder), so a batch replayed after a failure
replaces its own output instead of adding to it.

* :func:`start_zone_counts` keeps per-zone pickup counts, one row per zone text,
  and publishes the full table each batch.
* :func:`start_cell_day_counts` counts on-time pickups per cell and date with a
  watermark that bounds state, and sets late records aside.
* :func:`start_ingest` loads typed rows without replayed duplicates and
  quarantines bad records.
* :func:`start_hot_cells` keeps per-cell counts of the standard grid and
  republishes the Gi* top 50 after every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hotgrid.functions.rows import keep_where
from hotgrid.functions.text import finite
from hotgrid.operators import cells as C
from hotgrid.operators.zones import zone_counts
from hotgrid.plans.cells import HOT_K, hot_cells
from hotgrid.plans.trips import TYPED_COLUMNS, split_trips
from hotgrid.sources.tables import TRIPS_SCHEMA, pickup_points, read_trips, with_pickup

# A record is late when it reached the collector more than this after its pickup.
LATE_AFTER = "24 hours"
# Event-time watermark for the per-date counts. The event time is the pickup time, or the arrival if
# that is earlier, so a pickup time in the future never moves the watermark. Records arrive in
# received_at order and on-time ones are at most LATE_AFTER old, so none of them is dropped.
DATE_WATERMARK = "48 hours"


def wall_clock_instant(ts: F.Column) -> F.Column:
    """A TIMESTAMP for a TIMESTAMP_NTZ wall-clock time, read as UTC (watermarks need TIMESTAMP).

    Built from the calendar fields, so it does not depend on the session time zone.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.timestamp_seconds(seconds)


def trip_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Trip files landing in ``source_dir`` as a stream, oldest files first."""
    reader = spark.readStream.schema(TRIPS_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source_dir)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def start_zone_counts(
    trips: DataFrame, zones: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Per-zone pickup counts, any corner order; :func:`current_zone_counts` reads them.

    ``zones`` is the static zone table with decoded corners. Each batch counts its own pickups, reduced to
    locations first, and adds them to the totals that the batch before has written, however late a record is.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = zone_counts(zones, pickup_points(batch))
        if batch_id:
            before = batch.sparkSession.read.parquet(_batch_folder(out_dir, batch_id - 1))
            counts = counts.union(before).groupBy("rectangle").agg(F.sum("count").alias("count"))
        counts.write.mode("overwrite").parquet(_batch_folder(out_dir, batch_id))

    writer = trips.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def current_zone_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The totals written by the newest batch of :func:`start_zone_counts`."""
    totals = spark.read.parquet(out_dir)
    newest = totals.agg(F.max("batch_id")).first()[0]
    return totals.where(F.col("batch_id") == F.lit(newest)).select("rectangle", "count")


def start_cell_day_counts(
    trips: DataFrame, out_dir: str, checkpoint: str, grid: C.Grid = C.NYC, available_now: bool = True
) -> list[StreamingQuery]:
    """On-time pickups per (pickup date, x, y) within the grid's x and y bounds; late rows aside.

    Two queries share the source: late rows go to ``<out>/late``; on-time
    counts are emitted in update mode to ``<out>/changes/batch_id=<k>``. Counts
    of an event day only grow, so its current count is the largest emitted value.
    """
    pickups = _pickups_with_arrival(trips)
    late = F.col("received_at") > F.col("ts") + F.expr(f"INTERVAL {LATE_AFTER}")
    late_rows = keep_where(pickups, late)
    on_time = keep_where(pickups, ~late)
    b = grid.bounds()
    binned = on_time.select(
        wall_clock_instant(F.least("ts", "received_at")).alias("event"),
        F.to_date("ts").alias("pickup_date"),
        C.cell_index(F.col("x"), grid.step).alias("x"),
        C.cell_index(F.col("y"), grid.step).alias("y"),
    ).where(F.col("x").between(b.x_lo, b.x_hi) & F.col("y").between(b.y_lo, b.y_hi))
    counts = (
        binned.withWatermark("event", DATE_WATERMARK)
        .groupBy(F.window("event", "1 day").alias("day"), "pickup_date", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("day.start").alias("event_day"), "pickup_date", "x", "y", "n")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_folder(out_dir + "/changes", batch_id))

    q1 = _run(
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint + "/counts").foreachBatch(publish),
        available_now,
    )
    q2 = _run(
        late_rows.writeStream.format("parquet")
        .option("path", out_dir + "/late")
        .option("checkpointLocation", checkpoint + "/late")
        .outputMode("append"),
        available_now,
    )
    return [q1, q2]


def _pickups_with_arrival(trips: DataFrame) -> DataFrame:
    """Usable pickups (trip_id, ts, x, y) with the record's received_at."""
    decoded = with_pickup(trips).select("trip_id", "ts", "x", "y", "received_at")
    return keep_where(decoded, finite(F.col("x")) & finite(F.col("y")) & F.col("ts").isNotNull())


def cell_day_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts from the emitted changes: the largest value of each event day, summed per key."""
    changes = spark.read.parquet(out_dir + "/changes")
    days = changes.groupBy("event_day", "pickup_date", "x", "y").agg(F.max("n").alias("n"))
    return days.groupBy("pickup_date", "x", "y").agg(F.sum("n").cast("bigint").alias("n"))


def start_ingest(trips: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Typed rows to ``<out>/trips`` and rejected rows with a reason to ``<out>/quarantine``.

    A record whose trip_id an earlier batch has written, or that repeats within its
    own, is dropped; so replays are found however late they come, and nothing else is lost.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["trip_id"])
        for kind in ("trips", "quarantine") if batch_id else ():
            written = batch.sparkSession.read.parquet(f"{out_dir}/{kind}").where(F.col("batch_id") < batch_id)
            fresh = fresh.join(written.select("trip_id"), "trip_id", "left_anti")
        fresh = fresh.select(*batch.columns).persist()
        typed, quarantine = split_trips(fresh)
        typed.write.mode("overwrite").parquet(_batch_folder(out_dir + "/trips", batch_id))
        quarantine.write.mode("overwrite").parquet(_batch_folder(out_dir + "/quarantine", batch_id))
        fresh.unpersist()

    writer = trips.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)


def ingested_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed table written by :func:`start_ingest`."""
    return spark.read.parquet(out_dir + "/trips").select(*TYPED_COLUMNS, "pickup_ts", "x", "y")


def start_hot_cells(
    trips: DataFrame, out_dir: str, checkpoint: str, k: int = HOT_K, available_now: bool = True
) -> StreamingQuery:
    """Per-cell counts of the standard grid in state; the Gi* top k republished each batch.

    The state holds at most one row per grid cell, and each batch scores the
    whole (bounded) count table, so the published ranking always covers every
    record processed so far.
    """
    clipped = C.clip_cells(C.bin_cells(read_trips(trips)))
    counts = C.cell_counts(clipped)

    def publish(batch: DataFrame, batch_id: int) -> None:
        scored = C.gi_star(batch, C.NYC)
        hot_cells(scored, k).write.mode("overwrite").parquet(out_dir)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return _run(writer, available_now)

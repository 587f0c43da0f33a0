"""Streams keep on-time and late-delivered records, whatever other records claim."""

from __future__ import annotations

import datetime as dt

from hotgrid.sources.tables import TRIPS_SCHEMA
from hotgrid.streaming import trips as S


def land(spark, folder, number, rows):
    """Write invented trip records (id, pickup time, arrival) as one arriving file."""
    records = [(i, None, "V", pickup, None, 1, 1.0, "(-73.985,40.755)", "(-73.985,40.755)", 5.0, dt.datetime.fromisoformat(at)) for i, pickup, at in rows]
    spark.createDataFrame(records, TRIPS_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/batch-{number}")


def test_future_pickups_and_late_files_lose_nothing(spark, out_dir):
    land(spark, out_dir, 0, [(1, "2011-01-05 10:00:00", "2011-01-05 10:05:00"), (2, "2031-01-05 10:00:00", "2011-01-05 10:06:00")])
    stream = lambda: S.trip_stream(spark, f"{out_dir}/in/*")

    def run():
        for query in [*S.start_cell_day_counts(stream(), f"{out_dir}/days", f"{out_dir}/days-state"), S.start_ingest(stream(), f"{out_dir}/typed", f"{out_dir}/typed-state")]:
            query.awaitTermination()

    run()
    # A replay, a record on time, and one that was delivered hours after younger ones.
    land(spark, out_dir, 1, [(1, "2011-01-05 10:00:00", "2011-01-05 10:05:00"), (3, "2011-01-05 11:00:00", "2011-01-05 11:01:00"), (4, "2011-01-05 01:00:00", "2011-01-05 02:00:00")])
    run()
    counts = {str(r.pickup_date): r.n for r in S.cell_day_counts(spark, f"{out_dir}/days").collect()}
    assert counts == {"2011-01-05": 4, "2031-01-05": 1}
    assert sorted(r.trip_id for r in S.ingested_trips(spark, f"{out_dir}/typed").collect()) == [1, 2, 3, 4]


def test_late_and_unusable_records_are_set_aside(spark, out_dir):
    land(spark, out_dir, 0, [(1, "2011-01-05 10:00:00", "2011-01-05 10:05:00"), (2, "noon", "2011-01-05 10:06:00"), (3, "2011-01-03 10:00:00", "2011-01-05 10:07:00")])
    stream = lambda: S.trip_stream(spark, f"{out_dir}/in/*")
    for query in [*S.start_cell_day_counts(stream(), f"{out_dir}/days", f"{out_dir}/days-state"), S.start_ingest(stream(), f"{out_dir}/typed", f"{out_dir}/typed-state")]:
        query.awaitTermination()
    assert [r.n for r in S.cell_day_counts(spark, f"{out_dir}/days").collect()] == [1]
    assert [r.trip_id for r in spark.read.parquet(f"{out_dir}/days/late").collect()] == [3]
    assert [r.trip_id for r in spark.read.parquet(f"{out_dir}/typed/quarantine").collect()] == [2]

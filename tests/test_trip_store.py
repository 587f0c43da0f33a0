"""The store of pickups by place: whole content, files read for each zone, reruns and empty tables."""

from __future__ import annotations

from made_tables import listed, save
from pyspark.sql import functions as F

from hotgrid.plans import trips


def test_store_of_one_place_or_none(spark, out_dir):
    """Made-up trips, all from one place or without any."""
    lines = [{"zone_id": i, "rectangle": text} for i, text in enumerate(["1,1,-1,-1", "1,1,-1,-1", "5,5,6,6", "x", None])]
    for name, count in (("one", 50), ("none", 0)):
        folder = f"{out_dir}/{name}"
        save(spark, folder, "zones", lines)
        save(spark, folder, "trips", [{"trip_id": i, "pickup_point": "(0,0.5)", "pickup_time": "2011-01-05 08:00:00"} for i in range(count)])
        got = trips.trip_store(spark, folder, f"{folder}/store", least_files=4)
        assert listed(got) == [("1,1,-1,-1", count, count), ("5,5,6,6", 0, 0)]
        assert spark.read.parquet(f"{folder}/store").where(F.col("x") == 0).count() == count

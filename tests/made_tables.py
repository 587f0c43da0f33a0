"""Helpers for tests on small tables of their own."""

from __future__ import annotations

from hotgrid.sources.tables import SCHEMAS


def save(spark, folder, name, rows):
    """Write a small table made up for a test; columns that a row leaves out are null."""
    frame = spark.createDataFrame([tuple(row.get(f) for f in SCHEMAS[name].fieldNames()) for row in rows], SCHEMAS[name])
    frame.write.parquet(f"{folder}/{name}.parquet")


def listed(frame):
    return sorted(map(tuple, frame.collect()), key=repr)

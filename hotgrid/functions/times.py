"""Column expressions over timestamps without time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from the start of 1970 to a zoneless timestamp; no time zone or clock change plays a part."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (ts - start).cast("interval second").cast("bigint")


def at_second(seconds: Column) -> Column:
    """The zoneless timestamp so many seconds after the start of 1970."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return start + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))

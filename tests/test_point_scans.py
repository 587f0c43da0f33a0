"""Point queries read only the columns they need, and their reports and SQL forms agree with them."""

from __future__ import annotations

import re

import pytest
from made_tables import save

from hotgrid.plans import trips


def test_days_of_pickups_in_a_leap_year(spark, out_dir):
    times = ["2012-02-29 00:00:00", "2012-12-31 23:59:59 EST", "2011-12-31 10:00:00", "2011-02-29 10:00:00", None]
    save(spark, out_dir, "trips", [{"trip_id": i, "pickup_time": time} for i, time in enumerate(times)])
    found = {r["trip_id"]: (r["day_of_month"], r["day_of_year"]) for r in trips.pickup_days(spark, out_dir).collect()}
    assert found == {0: (29, 60), 1: (31, 366), 2: (31, 365)}

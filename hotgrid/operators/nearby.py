"""Great-circle distances, and the latest event near each place and time.

Places are put into tiles on the sphere: rows of equal height, each with as many columns as are still wide enough for
the radius, so tiles widen in degrees towards the poles and a search covers few of them everywhere. Longitudes wrap around.

The latest earlier event is looked for in growing spans of time. A row meets the events of its own span and the
one before; what they hold is later than anything older, so a row that finds one is done. Busy places are settled by the
first short span, and only the others look further back. No row ever meets the whole past of a busy place.
Events are gathered by tile and span, and only where rows look for them, so neither copies nor pairs of rows and events are written.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotgrid.functions.times import epoch_seconds
from hotgrid.session import cut_lineage

EARTH_KM = 6371.0
#: Seconds of the first span searched, and how much longer each further one is.
FIRST_SPAN, GROWTH = 2 * 86400, 32
#: Rows of one tile and span are dealt over so many tasks, and each that has any gets that tile's events.
DEALT = 8


def distance_km(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Great-circle distance of two places in degrees (x is longitude) on a sphere of 6371 km radius."""
    high, wide = F.sin(F.radians(y2 - y1) / 2), F.sin(F.radians(x2 - x1) / 2)
    chord = high * high + F.cos(F.radians(y1)) * F.cos(F.radians(y2)) * wide * wide
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))


def _columns_of(row: Column, height: float) -> Column:
    """Number of tiles around the sphere in a row, each wider than any longitudes within the radius; one at the poles."""
    highest = F.greatest(F.abs(row * height), F.abs((row + 1) * height)) + height
    return F.when(highest > 90 - 1.5 * height, 1).otherwise(F.floor(F.cos(F.radians(highest)) * (0.8 * 360 / height))).cast("bigint")


def _column_at(x: Column, columns: Column) -> Column:
    return F.floor((x + 180) / 360 * columns)


def sphere_tile(x: Column, y: Column, km: float) -> Column:
    """Struct (row, column) of the tile that holds a place, for searches within `km`; null beyond the poles."""
    height = math.degrees(km / EARTH_KM) * 1.000001
    row = F.floor(y / height)
    columns = _columns_of(row, height)
    return F.when(F.abs(y) <= 90, F.struct(row.alias("row"), F.pmod(_column_at(x, columns), columns).alias("column")))


def sphere_tiles_around(x: Column, y: Column, km: float) -> Column:
    """Array of all tiles with places within `km`; null beyond the poles."""
    height = math.degrees(km / EARTH_KM) * 1.000001
    own = F.floor(y / height)

    def of_row(row: Column) -> Column:
        columns = _columns_of(row, height)
        # A row's tiles are wider than the radius, so the neighbours of the own column suffice; short rows are taken whole.
        near = F.sequence(_column_at(x, columns) - 1, _column_at(x, columns) + 1)
        return F.transform(F.array_distinct(F.transform(near, lambda c: F.pmod(c, columns))), lambda c: F.struct(row.alias("row"), c.alias("column")))

    return F.when(F.abs(y) <= 90, F.flatten(F.transform(F.sequence(own - 1, own + 1), of_row)))


def latest_nearby(rows: DataFrame, events: DataFrame, km: float, first_span: int = FIRST_SPAN) -> DataFrame:
    """Give each row the latest event within `km` that isn't later than the row.

    `rows` has id (unique), ts, x, y; `events` has event_id, observed_at, x, y and any other columns. Adds the struct `found` with the
    events' columns and distance_km, null where no event is near. Equal times prefer the smaller event_id.
    """
    left = rows.select("id", "ts", "x", "y", epoch_seconds(F.col("ts")).alias("second"), sphere_tile(F.col("x"), F.col("y"), km).alias("tile"))
    left = cut_lineage(left.withColumn("hand", F.pmod(F.xxhash64("id"), F.lit(DEALT))))
    last = left.agg(F.max("second")).first()[0]
    described = F.struct("observed_at", (-F.col("event_id")).alias("tie"), F.struct(*events.columns).alias("event"))
    placed = events.select(epoch_seconds(F.col("observed_at")).alias("event_second"), described.alias("described"), F.explode(sphere_tiles_around(F.col("x"), F.col("y"), km)).alias("tile"))
    placed = cut_lineage(placed.where(F.col("event_second") <= F.lit(last)).join(left.select("tile").distinct(), "tile", "left_semi"))
    first = placed.agg(F.min("event_second")).first()[0]
    if first is None:
        return rows.withColumn("found", F.lit(None).cast(_found_type(events)))

    def near(candidate: Column) -> Column:
        event = candidate["event"]
        return (candidate["observed_at"] <= F.col("ts")) & (distance_km(F.col("x"), F.col("y"), event["x"], event["y"]) <= km)

    done, span = None, first_span
    while True:
        asked = left.withColumn("span", F.floor(F.col("second") / span))
        # An event also stands in the span after its own, where rows look back at it.
        spans = F.explode(F.array(F.floor(F.col("event_second") / span), F.floor(F.col("event_second") / span) + 1))
        dealt = placed.withColumn("span", spans).join(asked.select("tile", "span", "hand").distinct(), ["tile", "span"])
        known = dealt.groupBy("tile", "span", "hand").agg(F.sort_array(F.collect_list("described"), asc=False).alias("known"))
        met = asked.join(known, ["tile", "span", "hand"], "left")
        # Latest events come first, so the first one near is the one wanted.
        searched = cut_lineage(met.select(*left.columns, F.get(F.filter("known", near), F.lit(0))["event"].alias("event")))
        over = last - first < span
        found = searched if over else searched.where("event is not null")
        done = found if done is None else done.union(found)
        if over:
            break
        left, span = searched.where("event is null").drop("event"), span * GROWTH
    apart = distance_km(F.col("x"), F.col("y"), F.col("event.x"), F.col("event.y"))
    event = F.struct(*(F.col(f"event.{name}").alias(name) for name in events.columns), apart.alias("distance_km"))
    return done.select("id", "ts", "x", "y", F.when(F.col("event").isNotNull(), event).alias("found"))


def _found_type(events: DataFrame) -> str:
    fields = [f"`{f.name}`: {f.dataType.simpleString()}" for f in events.schema]
    return f"struct<{', '.join([*fields, 'distance_km: double'])}>"

"""Readers for the point, rectangle, trip, request and grid tables.

Each table is read with a declared schema, so a changed upstream file fails at
the scan instead of silently re-typing a column. ``decode_*`` functions turn the
raw text columns into typed coordinates with native expressions; rows whose text
does not decode are dropped (or, with the ``*_outcome`` helpers, labelled so a
caller can quarantine them).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotgrid.functions.rows import keep_where
from hotgrid.functions.text import coordinate, finite, parse_pickup_time, strip_parentheses

TRIPS_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("medallion", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("pickup_time", T.StringType()),
        T.StructField("dropoff_time", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("pickup_point", T.StringType()),
        T.StructField("dropoff_point", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.LongType()),
        T.StructField("rectangle", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("rectangle", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("point", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("observed_at", T.TimestampNTZType()),
    ]
)

REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("task", T.StringType()),
        T.StructField("rectangle", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
)

GRIDS_SCHEMA = T.StructType(
    [
        T.StructField("grid_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("x_min", T.DoubleType()),
        T.StructField("x_max", T.DoubleType()),
        T.StructField("y_min", T.DoubleType()),
        T.StructField("y_max", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
        T.StructField("time_axis", T.StringType()),
        T.StructField("z_min", T.IntegerType()),
        T.StructField("z_max", T.IntegerType()),
    ]
)

SCHEMAS = {
    "trips": TRIPS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "areas": AREAS_SCHEMA,
    "points": POINTS_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "grids": GRIDS_SCHEMA,
}


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------------------
# Points


def point_xy(text: Column) -> tuple[Column, Column]:
    """Decoded (x, y) of ``x,y[,...]`` text; NULL when either does not decode."""
    return coordinate(text, 0), coordinate(text, 1)


def decode_points(df: DataFrame, text_col: str = "point") -> DataFrame:
    """Add DOUBLE ``x`` and ``y`` decoded from point text; drop rows that do not decode.

    The text is kept verbatim and every other column passes through, so
    repeated rows stay repeated.
    """
    x, y = point_xy(F.col(text_col))
    out = df.withColumn("x", x).withColumn("y", y)
    return keep_where(out, finite(F.col("x")) & finite(F.col("y")))


def read_points(points: DataFrame) -> DataFrame:
    """Valid rows of a points table: point_id, point, x, y, category, observed_at."""
    return decode_points(points).select("point_id", "point", "x", "y", "category", "observed_at")


def point_locations(points: DataFrame, *keys: str) -> DataFrame:
    """Columns ``keys``, x and y of the valid rows; no other column but the text is read."""
    return decode_points(points.select(*keys, "point")).select(*keys, "x", "y")


def bad_point_rows(points: DataFrame) -> DataFrame:
    """Rows of a points table whose text does not decode, with the reason.

    reason is ``missing`` for NULL text and ``malformed`` otherwise. Together
    with :func:`read_points` this covers every input row exactly once.
    """
    x, y = point_xy(F.col("point"))
    decoded = points.select("point_id", "point", F.coalesce(finite(x) & finite(y), F.lit(False)).alias("ok"))
    bad = keep_where(decoded, ~F.col("ok"))
    return bad.select(
        "point_id",
        "point",
        F.when(F.col("point").isNull(), F.lit("missing")).otherwise(F.lit("malformed")).alias("reason"),
    )


# ---------------------------------------------------------------------------
# Rectangles


def rectangle_corners(text: Column) -> tuple[Column, Column, Column, Column]:
    """Decoded (x1, y1, x2, y2) in the order written; NULLs when text is invalid."""
    x1, y1, x2, y2 = (coordinate(text, i) for i in range(4))
    return x1, y1, x2, y2


def decode_rectangles(df: DataFrame, text_col: str = "rectangle") -> DataFrame:
    """Add DOUBLE ``x1, y1, x2, y2`` from rectangle text; drop rows that do not decode.

    Corners keep the order written; operators choose ordered or any-corner
    containment themselves.
    """
    x1, y1, x2, y2 = rectangle_corners(F.col(text_col))
    out = df.withColumns({"x1": x1, "y1": y1, "x2": x2, "y2": y2})
    return keep_where(out, valid_rectangle())


def valid_rectangle() -> Column:
    """All four decoded corners x1, y1, x2, y2 are finite."""
    return finite(F.col("x1")) & finite(F.col("y1")) & finite(F.col("x2")) & finite(F.col("y2"))


def read_rectangles(areas: DataFrame) -> DataFrame:
    """Valid rows of an areas table: area_id, rectangle, code, x1, y1, x2, y2."""
    return decode_rectangles(areas).select("area_id", "rectangle", "code", "x1", "y1", "x2", "y2")


def normalize_corners(df: DataFrame) -> DataFrame:
    """Add ``x_min, y_min, x_max, y_max`` from two opposite corners in any order."""
    return df.withColumns(
        {
            "x_min": F.least("x1", "x2"),
            "y_min": F.least("y1", "y2"),
            "x_max": F.greatest("x1", "x2"),
            "y_max": F.greatest("y1", "y2"),
        }
    )


def decode_zones(zones: DataFrame) -> DataFrame:
    """Zone lines whose rectangle decodes, with corners as written and normalised."""
    return normalize_corners(decode_rectangles(zones))


# ---------------------------------------------------------------------------
# Trips


def pickup_xy(trips: DataFrame) -> tuple[Column, Column]:
    """Decoded pickup (x, y): parentheses removed, first two numbers."""
    text = strip_parentheses(F.col("pickup_point"))
    return coordinate(text, 0), coordinate(text, 1)


def with_pickup(trips: DataFrame) -> DataFrame:
    """Add decoded ``x``, ``y`` and ``ts`` (NULL where the text is unusable)."""
    x, y = pickup_xy(trips)
    return trips.withColumns({"x": x, "y": y, "ts": parse_pickup_time(F.col("pickup_time"))})


def valid_point() -> Column:
    """Decoded x and y are both finite (FALSE, never NULL)."""
    return F.coalesce(finite(F.col("x")) & finite(F.col("y")), F.lit(False))


def pickup_points(trips: DataFrame) -> DataFrame:
    """trip_id, x, y of trips rows with a usable pickup point (time not needed).

    Only the needed columns are decoded and carried, so the scan reads two.
    """
    x, y = pickup_xy(trips)
    out = trips.select("trip_id", x.alias("x"), y.alias("y"))
    return keep_where(out, finite(F.col("x")) & finite(F.col("y")))


def read_trips(trips: DataFrame, *carried: str) -> DataFrame:
    """Typed pickups: trip_id, ts, x, y and the carried columns for rows with a usable point and time."""
    out = with_pickup(trips).select("trip_id", "ts", "x", "y", *carried)
    return keep_where(out, finite(F.col("x")) & finite(F.col("y")) & F.col("ts").isNotNull())


def pickup_days(trips: DataFrame) -> DataFrame:
    """Rows with a usable pickup time, with their day of month and day of year."""
    ts = parse_pickup_time(F.col("pickup_time"))
    out = keep_where(trips.select("trip_id", ts.alias("ts")), F.col("ts").isNotNull())
    return out.select(
        "trip_id",
        "ts",
        F.dayofmonth("ts").alias("day_of_month"),
        F.dayofyear("ts").alias("day_of_year"),
    )


def trip_outcome(df: DataFrame) -> Column:
    """Validation outcome of a row from :func:`with_pickup`: bad_point, bad_time or ok."""
    return (
        F.when(~valid_point(), F.lit("bad_point"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("ok"))
    )


def trip_ends(trips: DataFrame) -> DataFrame:
    """Both ends of every trip as rows of their own: trip_id, side (pickup or dropoff), pickup_point, pickup_time.

    The names are those of pickups, so every reader of pickups also takes drop-offs.
    """
    ends = [
        F.struct(F.lit(side).alias("side"), F.col(f"{side}_point").alias("pickup_point"), F.col(f"{side}_time").alias("pickup_time"))
        for side in ("pickup", "dropoff")
    ]
    return trips.select("trip_id", F.inline(F.array(*ends)))


def _delimited(spark: SparkSession, path: str, names: list[str], sep: str) -> DataFrame:
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    options = {"sep": sep, "header": "false", "escape": '"', "multiLine": "true", "enforceSchema": "true"}
    blanks = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return spark.read.schema(schema).options(**options, **blanks).csv(path)


def read_trip_text(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read headerless delimited trip records: field 2 is the pickup time, field 6 the pickup point.

    Quoted fields may hold separators, doubled quotes and line breaks, so each file is read by one task:
    deliver a large table as many files. The frame has the names of the trips table, and ids of its own.
    """
    names = ["vendor", "pickup_time", "dropoff_time", "passenger_count", "trip_distance", "pickup_point"]
    return _delimited(spark, path, names, sep).withColumn("trip_id", F.monotonically_increasing_id())


def read_delimited_text(spark: SparkSession, path: str, name: str, sep: str = "\t") -> DataFrame:
    """Read the first field of headerless delimited text (points or rectangles) into a column ``name``."""
    return _delimited(spark, path, [name], sep)

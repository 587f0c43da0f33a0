"""SQL spatial predicates over raw coordinate text.

``register_sql_functions`` defines two temporary SQL functions so that users can
write range and distance queries directly in Spark SQL:

* ``ST_Contains(rectangle_text, point_text)``: TRUE when the point lies inside the
  rectangle with its corners as written (``x1 <= x <= x2`` and ``y1 <= y <= y2``,
  edges inclusive); NULL when either text does not decode.
* ``ST_Within(point_text_1, point_text_2, d)``: TRUE when the Euclidean distance
  over as many coordinates as the shorter text has is at most ``d``; NULL when a
  used field does not decode.

Both are SQL-bodied functions, so Catalyst inlines them as native expressions:
they need no Python. Each text is decoded once a call.
A join written as ``JOIN ... ON ST_Contains(...)`` still plans as a nested loop;
large joins should use :func:`hotgrid.operators.joins.range_join` and
:func:`hotgrid.operators.joins.distance_join`, which key the join on grid tiles.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from hotgrid.functions.text import MAX_DOUBLE, NUMBER_PATTERN


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _coords_sql(arg: str) -> str:
    trimmed = f"regexp_replace({arg}, '(,)+$', '')"
    parts = (
        f"CASE WHEN {arg} = '' THEN array('') WHEN {trimmed} = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({trimmed}, ',', -1) END"
    )
    numbers = f"transform({parts}, f -> try_cast(regexp_extract(f, {_sql_string(NUMBER_PATTERN)}, 1) AS DOUBLE))"
    return f"transform({numbers}, v -> CASE WHEN abs(v) <= {MAX_DOUBLE!r} THEN v END)"


def _within_sql(a: str, b: str) -> str:
    """The last branches of a CASE that tests the distance of two decoded coordinate arrays."""
    used = f"least(size({a}), size({b}))"
    return f"""
              WHEN exists(slice({a}, 1, {used}), v -> v IS NULL) OR exists(slice({b}, 1, {used}), v -> v IS NULL) THEN NULL
              ELSE sqrt(aggregate(zip_with({a}, {b}, (x, y) -> (x - y) * (x - y)), 0D, (sum, q) -> sum + coalesce(q, 0D))) <= d"""


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``ST_Contains``, ``ST_Within``, ``hotgrid_coords`` and ``hotgrid_within`` as temporary SQL functions.

    ``hotgrid_coords(text)`` decodes coordinate text to ARRAY<DOUBLE> (NULL
    elements where a field is not a finite number), which SQL joins use to
    derive grid-tile keys in front of the spatial predicate. ``hotgrid_within(a, b, d)``
    is the test of ``ST_Within`` on such arrays, so a join decodes each text once
    instead of once a pair.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_coords(t STRING) RETURNS ARRAY<DOUBLE> RETURN "
        + _coords_sql("t")
    )
    spark.sql(
        """
        CREATE OR REPLACE TEMPORARY FUNCTION ST_Contains(rectangle STRING, point STRING)
        RETURNS BOOLEAN RETURN
          transform(array(struct(hotgrid_coords(rectangle) AS r, hotgrid_coords(point) AS p)), t ->
            CASE WHEN size(t.r) >= 4 AND size(t.p) >= 2
                  AND NOT exists(slice(t.r, 1, 4), v -> v IS NULL) AND NOT exists(slice(t.p, 1, 2), v -> v IS NULL)
            THEN t.r[0] <= t.p[0] AND t.p[0] <= t.r[2] AND t.r[1] <= t.p[1] AND t.p[1] <= t.r[3]
            END)[0]
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION ST_Within(p1 STRING, p2 STRING, d DOUBLE)
        RETURNS BOOLEAN RETURN
          transform(array(struct(hotgrid_coords(p1) AS a, hotgrid_coords(p2) AS b)), t ->
            CASE
              WHEN p1 IS NULL OR p2 IS NULL OR d IS NULL THEN NULL
{_within_sql("t.a", "t.b")}
            END)[0]
        """
    )
    spark.sql(
        f"""
        CREATE OR REPLACE TEMPORARY FUNCTION hotgrid_within(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, d DOUBLE)
        RETURNS BOOLEAN RETURN CASE WHEN a IS NULL OR b IS NULL OR d IS NULL THEN NULL {_within_sql("a", "b")} END
        """
    )

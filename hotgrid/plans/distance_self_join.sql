-- Ordered pairs of point rows within 0.001, by an all-pairs join.
-- DuckDB dialect, over tables registered under their own names.
WITH pts AS (
  SELECT point_id, point, x, y FROM (SELECT point_id, point, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(point, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(point, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(point, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(point, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y FROM points)
  WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT a.point_id AS left_point_id, b.point_id AS right_point_id,
  sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
FROM pts a JOIN pts b ON abs(a.x - b.x) <= 1e-3 AND abs(a.y - b.y) <= 1e-3
WHERE sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 1e-3

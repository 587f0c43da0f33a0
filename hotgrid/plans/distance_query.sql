-- Points within 0.02 of (-73.98, 40.75), with the distance.
-- DuckDB dialect, over tables registered under their own names.
WITH pts AS (
  SELECT point_id, point, x, y FROM (SELECT point_id, point, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(point, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(point, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(point, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(point, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y FROM points)
  WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT point_id, point, x, y, sqrt((x + 73.98e0) * (x + 73.98e0) + (y - 40.75e0) * (y - 40.75e0)) AS distance FROM pts
WHERE sqrt((x + 73.98e0) * (x + 73.98e0) + (y - 40.75e0) * (y - 40.75e0)) <= 2e-2

-- Pickups per zone text, any corner order, by an all-pairs join.
-- DuckDB dialect, over tables registered under their own names.
WITH zn AS (
  SELECT zone_id, rectangle, x1, y1, x2, y2 FROM (SELECT zone_id, rectangle, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x1,
    (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y1, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[3], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[3], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x2, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[4], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[4], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y2 FROM zones)
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
),
pk AS (
  SELECT trip_id, x, y FROM (SELECT trip_id, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y FROM trips)
  WHERE x IS NOT NULL AND y IS NOT NULL
)
SELECT zn.rectangle, count(*) AS count FROM zn JOIN pk
  ON least(x1, x2) <= pk.x AND pk.x <= greatest(x1, x2) AND least(y1, y2) <= pk.y AND pk.y <= greatest(y1, y2)
GROUP BY zn.rectangle

-- Points per area with ordered corners, areas without points at 0.
-- DuckDB dialect, over tables registered under their own names.
WITH pts AS (
  SELECT point_id, point, x, y FROM (SELECT point_id, point, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(point, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(point, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(point, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(point, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y FROM points)
  WHERE x IS NOT NULL AND y IS NOT NULL
), ar AS (
  SELECT area_id, rectangle, x1, y1, x2, y2 FROM (SELECT area_id, rectangle, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x1,
    (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y1, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[3], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[3], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x2, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(rectangle, ',')[4], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(rectangle, ',')[4], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y2 FROM areas)
  WHERE x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
)
SELECT ar.area_id, ar.rectangle, CAST(count(pts.point_id) AS BIGINT) AS points FROM ar LEFT JOIN pts
  ON ar.x1 <= pts.x AND pts.x <= ar.x2 AND ar.y1 <= pts.y AND pts.y <= ar.y2
GROUP BY ar.area_id, ar.rectangle

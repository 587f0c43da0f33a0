-- Close pairs of sites by category and distance, by comparing all pairs.
-- DuckDB dialect, over tables registered under their own names.
WITH texts AS (
  SELECT DISTINCT point_id, category, string_split(point, ',') AS f FROM points
), numbers AS (
  SELECT point_id, category, list_transform(f[1:2], lambda t: TRY_CAST(regexp_extract(t, '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) AS c FROM texts
), sites AS (
  SELECT point_id, category, c[1] AS x, c[2] AS y FROM numbers WHERE isfinite(c[1]) AND isfinite(c[2])
), distances AS (
  SELECT unnest([0.001, 0.01, 0.1, 1, 10])::DOUBLE AS distance
), pairs AS (
  SELECT a.category AS a, b.category AS b, sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS apart
  FROM sites a JOIN sites b ON a.point_id < b.point_id
), general AS (
  SELECT distance, (SELECT count(*) FROM pairs WHERE apart <= distance) / nullif((SELECT count(*) FROM pairs), 0) AS share FROM distances
), kinds AS (
  SELECT category, count(*) * (count(*) - 1) / 2 AS possible FROM sites WHERE category IS NOT NULL GROUP BY category
), close AS (
  SELECT a AS category, distance, count(*) AS pairs FROM pairs JOIN distances ON apart <= distance WHERE a = b GROUP BY ALL
)
SELECT category, distance, coalesce(pairs, 0) AS pairs, coalesce(pairs, 0) / nullif(possible, 0) / nullif(share, 0) AS ratio
FROM kinds CROSS JOIN general LEFT JOIN close USING (category, distance)

-- Latest site observation within one kilometre before each pickup, by comparing all pairs.
-- DuckDB dialect, over tables registered under their own names.
WITH decoded AS (
  SELECT DISTINCT trip_id, list_transform(string_split(translate(pickup_point, '()', ''), ',')[1:2], lambda t: TRY_CAST(regexp_extract(t, '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) AS c, CASE WHEN TRY_CAST(regexp_extract(pickup_time, ' ([0-9]+):', 1) AS INTEGER) <= 23 THEN TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)', 1) AS TIMESTAMP) END AS started, CASE WHEN TRY_CAST(regexp_extract(dropoff_time, ' ([0-9]+):', 1) AS INTEGER) <= 23 THEN TRY_CAST(regexp_extract(dropoff_time, '^[ \t]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)', 1) AS TIMESTAMP) END AS ended FROM trips
), sites AS (
  SELECT DISTINCT point_id, category, observed_at, list_transform(string_split(point, ',')[1:2], lambda t: TRY_CAST(regexp_extract(t, '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) AS c FROM points
), pickups AS (
  SELECT trip_id, started, c[1] AS x, c[2] AS y FROM decoded WHERE isfinite(c[1]) AND isfinite(c[2]) AND started IS NOT NULL
), apart AS (
  SELECT p.trip_id, s.point_id, s.category, s.observed_at, 2 * 6371 * asin(least(1, sqrt(
    sin(radians(s.c[2] - p.y) / 2) ** 2 + cos(radians(p.y)) * cos(radians(s.c[2])) * sin(radians(s.c[1] - p.x) / 2) ** 2))) AS distance_km
  FROM pickups p JOIN sites s ON abs(s.c[2] - p.y) < 0.01 AND abs(p.y) <= 90 AND abs(s.c[2]) <= 90 AND s.observed_at <= p.started AND isfinite(s.c[1])
), latest AS (
  SELECT * FROM apart WHERE distance_km <= 1 QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY observed_at DESC, point_id) = 1
)
SELECT trip_id, point_id, category, observed_at, distance_km FROM pickups LEFT JOIN latest USING (trip_id)

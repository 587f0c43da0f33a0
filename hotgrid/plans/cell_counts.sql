-- Pickups per occupied cell of the standard grid, by the plain definition.
-- DuckDB dialect, over tables registered under their own names.
WITH pickups AS (
  SELECT trip_id, ts, x, y FROM (SELECT trip_id, (CASE WHEN TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 4) AS BIGINT) <= 23 AND TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 5) AS BIGINT) <= 59 AND TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 6) AS BIGINT) <= 59 THEN TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d', TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 1) AS BIGINT), TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 2) AS BIGINT), TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 3) AS BIGINT), TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 4) AS BIGINT), TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 5) AS BIGINT), TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)', 6) AS BIGINT)) AS TIMESTAMP) END) AS ts, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[1], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS x, (CASE WHEN isfinite(TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(string_split(replace(replace(pickup_point, '(', ''), ')', ''), ',')[2], '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE) END) AS y FROM trips)
  WHERE ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
),
cells AS (
  SELECT CAST(floor(x / 1e-2) AS INTEGER) AS x, CAST(floor(y / 1e-2) AS INTEGER) AS y, CAST(day(ts) AS INTEGER) AS z FROM pickups
  WHERE floor(x / 1e-2) BETWEEN -7450 AND -7370 AND floor(y / 1e-2) BETWEEN 4050 AND 4090
),
counts AS (SELECT x, y, z, count(*) AS n FROM cells GROUP BY x, y, z),
moments AS (
  SELECT sum(n) / 102951.0 AS mean,
         sqrt(greatest(sum(n * n) / 102951.0 - (sum(n) / 102951.0) * (sum(n) / 102951.0), 0)) AS sd
  FROM counts
),
sums AS (
  SELECT a.x, a.y, a.z, a.n, count(*) AS w, sum(b.n) AS t
  FROM counts a JOIN counts b ON abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
  GROUP BY a.x, a.y, a.z, a.n
),
scores AS (
  SELECT x, y, z, n, w, t,
    CASE WHEN sd > 0 THEN (t - mean * w) / (sd * sqrt((102951.0 * w - w * w) / 102950.0)) END AS g
  FROM sums, moments
)
SELECT x, y, z, n FROM counts

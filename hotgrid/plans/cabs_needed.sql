-- Trips under way at once by cell and hour, counted anew at every moment that one starts.
-- DuckDB dialect, over tables registered under their own names.
WITH decoded AS (
  SELECT DISTINCT trip_id, list_transform(string_split(translate(pickup_point, '()', ''), ',')[1:2], lambda t: TRY_CAST(regexp_extract(t, '^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$', 1) AS DOUBLE)) AS c, CASE WHEN TRY_CAST(regexp_extract(pickup_time, ' ([0-9]+):', 1) AS INTEGER) <= 23 THEN TRY_CAST(regexp_extract(pickup_time, '^[ \t]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)', 1) AS TIMESTAMP) END AS started, CASE WHEN TRY_CAST(regexp_extract(dropoff_time, ' ([0-9]+):', 1) AS INTEGER) <= 23 THEN TRY_CAST(regexp_extract(dropoff_time, '^[ \t]*([0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+)', 1) AS TIMESTAMP) END AS ended FROM trips
), placed AS (
  SELECT floor(c[1] / 1e-2)::INTEGER AS x, floor(c[2] / 1e-2)::INTEGER AS y, started, ended FROM decoded
  WHERE floor(c[1] / 1e-2) BETWEEN -7450 AND -7370 AND floor(c[2] / 1e-2) BETWEEN 4050 AND 4090 AND ended > started
), hours AS (
  SELECT x, y, started, ended, unnest(generate_series(date_trunc('hour', started), ended - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour FROM placed
), moments AS (
  SELECT DISTINCT x, y, hour, greatest(started, hour) AS moment FROM hours
), loads AS (
  SELECT x, y, hour, moment, count(*) AS load FROM moments JOIN hours USING (x, y, hour) WHERE started <= moment AND moment < ended GROUP BY ALL
), busy AS (
  SELECT x, y, hour, sum(epoch(least(ended, hour + INTERVAL 1 HOUR)) - epoch(greatest(started, hour)))::BIGINT AS busy_seconds FROM hours GROUP BY ALL
)
SELECT x, y, hour, max(load) AS peak, busy_seconds FROM loads JOIN busy USING (x, y, hour) GROUP BY ALL

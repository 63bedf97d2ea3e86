-- Arrival delay in whole seconds per asset and reading day.
WITH d AS (
  SELECT asset_id, CAST(ts AS DATE) AS day,
         CAST(floor((epoch_us(ingested_at) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay
  FROM sensor_log
)
SELECT asset_id, day, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_1d, max(delay) AS max_delay
FROM d GROUP BY asset_id, day

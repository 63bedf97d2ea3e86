-- Rows, distinct readings, extra copies and longest re-export delay per asset and reading day.
WITH g AS (
  SELECT asset_id, ts, count(*) AS copies,
         (epoch_us(max(ingested_at)) - epoch_us(min(ingested_at))) // 1000000 AS delay
  FROM sensor_log
  GROUP BY asset_id, ts, CAST(oat AS VARCHAR), CAST(oah AS VARCHAR), CAST(sat AS VARCHAR), source_file
)
SELECT asset_id, CAST(ts AS DATE) AS day, sum(copies) AS rows, count(*) AS readings,
       sum(copies) - count(*) AS extra_copies, max(delay) AS max_delay_seconds
FROM g GROUP BY asset_id, CAST(ts AS DATE)

-- Minutes of an asset holding two or more distinct readings (NaN equals NaN).
WITH d AS (
  SELECT DISTINCT asset_id, ts, CAST(oat AS VARCHAR) AS oat, CAST(oah AS VARCHAR) AS oah,
         CAST(sat AS VARCHAR) AS sat, epoch_us(ts) AS us
  FROM sensor_log
), m AS (
  SELECT *, make_timestamp(((us - (((us % 60000000) + 60000000) % 60000000)) // 60000000
            + CASE WHEN (((us % 60000000) + 60000000) % 60000000) > 30000000
                     OR ((((us % 60000000) + 60000000) % 60000000) = 30000000
                         AND ((us - (((us % 60000000) + 60000000) % 60000000)) // 60000000) % 2 <> 0)
                   THEN 1 ELSE 0 END) * 60000000) AS minute
  FROM d
)
SELECT asset_id, minute, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY asset_id, minute HAVING count(*) >= 2

-- Sensor readings with NaN channels as NULL and ts rounded to the nearest minute
-- (exact half-minutes to the even number of minutes since 1970-01-01).
WITH s AS (
  SELECT *, epoch_us(ts) AS us FROM sensor_log
), q AS (
  SELECT *, ((us % 60000000) + 60000000) % 60000000 AS rem FROM s
), w AS (
  SELECT *, (us - rem) // 60000000 AS whole FROM q
)
SELECT reading_id, site_id, asset_id, ts, source_file, ingested_at,
       CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS oat,
       CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END AS oah,
       CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS sat,
       make_timestamp((whole + CASE WHEN rem > 30000000 OR (rem = 30000000 AND whole % 2 <> 0)
                                    THEN 1 ELSE 0 END) * 60000000) AS minute
FROM w

-- Daily rows, missing values and min, max, mean of present values per asset and channel.
WITH s AS (
  SELECT asset_id, CAST(ts AS DATE) AS day,
         CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS oat,
         CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END AS oah,
         CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS sat
  FROM sensor_log
), l AS (
  SELECT asset_id, day, 'oat' AS channel, oat AS v FROM s
  UNION ALL SELECT asset_id, day, 'oah', oah FROM s
  UNION ALL SELECT asset_id, day, 'sat', sat FROM s
)
SELECT asset_id, day, channel, count(*) AS n, count(*) - count(v) AS missing,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value
FROM l GROUP BY asset_id, day, channel

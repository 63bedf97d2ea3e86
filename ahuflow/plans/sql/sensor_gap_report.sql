-- Runs of missing minutes between consecutive logged minutes of an asset.
WITH s AS (SELECT asset_id, epoch_us(ts) AS us FROM sensor_log),
m AS (
  SELECT DISTINCT asset_id, ((us - (((us % 60000000) + 60000000) % 60000000)) // 60000000
         + CASE WHEN (((us % 60000000) + 60000000) % 60000000) > 30000000
                  OR ((((us % 60000000) + 60000000) % 60000000) = 30000000
                      AND ((us - (((us % 60000000) + 60000000) % 60000000)) // 60000000) % 2 <> 0)
                THEN 1 ELSE 0 END) AS mi
  FROM s
), n AS (
  SELECT asset_id, mi, lead(mi) OVER (PARTITION BY asset_id ORDER BY mi) AS nx FROM m
)
SELECT asset_id, make_timestamp((mi + 1) * 60000000) AS gap_start, make_timestamp((nx - 1) * 60000000) AS gap_end,
       nx - mi - 1 AS missing
FROM n WHERE nx - mi > 1

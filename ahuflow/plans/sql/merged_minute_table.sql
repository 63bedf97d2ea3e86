-- Per-minute sensor table keeping the latest-arrived reading of each key.
WITH s AS (SELECT *, epoch_us(ts) AS us FROM sensor_log),
m AS (
  SELECT *, make_timestamp(((us - (((us % 60000000) + 60000000) % 60000000)) // 60000000
            + CASE WHEN (((us % 60000000) + 60000000) % 60000000) > 30000000
                     OR ((((us % 60000000) + 60000000) % 60000000) = 30000000
                         AND ((us - (((us % 60000000) + 60000000) % 60000000)) // 60000000) % 2 <> 0)
                   THEN 1 ELSE 0 END) * 60000000) AS minute
  FROM s
)
SELECT asset_id, minute, reading_id, ts,
       CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS oat,
       CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END AS oah,
       CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS sat, ingested_at
FROM m QUALIFY row_number() OVER (PARTITION BY asset_id, minute ORDER BY ingested_at DESC, reading_id) = 1

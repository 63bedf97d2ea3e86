-- Label ten complete readings later per asset (ties by reading id).
WITH s AS (
  SELECT * FROM sensor_log
  WHERE oat IS NOT NULL AND oah IS NOT NULL AND sat IS NOT NULL
    AND CAST(oat AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(oah AS VARCHAR) NOT IN ('nan', '-nan')
    AND CAST(sat AS VARCHAR) NOT IN ('nan', '-nan')
)
SELECT reading_id, asset_id, ts,
       lead(sat, 10) OVER (PARTITION BY asset_id ORDER BY ts, reading_id) AS label,
       lead(ts, 10) OVER (PARTITION BY asset_id ORDER BY ts, reading_id) AS label_ts
FROM s

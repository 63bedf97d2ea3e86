-- Full outer join of full-set control rows and sensor readings (exact copies once, the
-- smallest reading id kept) on asset and rounded minute.
WITH s AS (
  SELECT * FROM {{sensor_minutes}}
  QUALIFY row_number() OVER (PARTITION BY asset_id, ts, oat, oah, sat ORDER BY reading_id) = 1
), c AS (
  SELECT * FROM control_log WHERE sheet = 'origin'
)
SELECT coalesce(c.asset_id, s.asset_id) AS asset_id, coalesce(c.ts, s.minute) AS ts, c.control_id, s.reading_id,
       c.cdu, c.fan, s.oat, s.oah, s.sat
FROM c FULL OUTER JOIN s ON c.asset_id = s.asset_id AND c.ts = s.minute

-- Per-asset and overall minimum and maximum of the aligned field columns.
WITH j AS (
  SELECT s.asset_id, CASE WHEN CAST(c.cdu AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE c.cdu END AS cdu, CASE WHEN CAST(c.fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE c.fan END AS fan, s.oat, s.oah, s.sat
  FROM {{sensor_minutes}} s
  JOIN control_log c ON c.sheet = 'origin' AND c.asset_id = s.asset_id AND c.ts = s.minute
), l AS (
  SELECT asset_id, 'cdu' AS column_name, cdu AS v FROM j
  UNION ALL SELECT asset_id, 'fan', fan FROM j
  UNION ALL SELECT asset_id, 'oat', oat FROM j
  UNION ALL SELECT asset_id, 'oah', oah FROM j
  UNION ALL SELECT asset_id, 'sat', sat FROM j
)
SELECT asset_id, column_name, min(v) AS min_value, max(v) AS max_value FROM l GROUP BY asset_id, column_name
UNION ALL
SELECT NULL, column_name, min(v), max(v) FROM l GROUP BY column_name

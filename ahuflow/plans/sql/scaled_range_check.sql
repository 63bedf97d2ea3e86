-- Field values below or above the stored 'field_inputs' range, per column.
WITH v AS (
  SELECT 'oat' AS column_name, CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS v FROM sensor_log
  UNION ALL SELECT 'oah', CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END FROM sensor_log
  UNION ALL SELECT 'cdu', CASE WHEN CAST(cdu AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu END FROM control_log WHERE sheet = 'origin'
  UNION ALL SELECT 'fan', CASE WHEN CAST(fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fan END FROM control_log WHERE sheet = 'origin'
), r AS (
  SELECT column_name, max(min_value) AS lo, max(max_value) AS hi
  FROM scaler_ranges WHERE scaler_name = 'field_inputs' GROUP BY column_name
)
SELECT v.column_name, count(v.v) AS n, count(*) FILTER (WHERE v.v < r.lo) AS below,
       count(*) FILTER (WHERE v.v > r.hi) AS above
FROM v LEFT JOIN r ON r.column_name = v.column_name
GROUP BY v.column_name

-- Minimum and maximum of each simulator channel per run and over all runs (NaN ignored).
WITH l AS (
  SELECT run_id, 'oat' AS column_name, CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS v FROM run_rows
  UNION ALL SELECT run_id, 'oah' AS column_name, CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END AS v FROM run_rows
  UNION ALL SELECT run_id, 'cdu1' AS column_name, CASE WHEN CAST(cdu1 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu1 END AS v FROM run_rows
  UNION ALL SELECT run_id, 'cdu2' AS column_name, CASE WHEN CAST(cdu2 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu2 END AS v FROM run_rows
  UNION ALL SELECT run_id, 'cdu3' AS column_name, CASE WHEN CAST(cdu3 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu3 END AS v FROM run_rows
  UNION ALL SELECT run_id, 'cdu4' AS column_name, CASE WHEN CAST(cdu4 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu4 END AS v FROM run_rows
  UNION ALL SELECT run_id, 'fan' AS column_name, CASE WHEN CAST(fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fan END AS v FROM run_rows
  UNION ALL SELECT run_id, 'sat' AS column_name, CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS v FROM run_rows
)
SELECT run_id, column_name, min(v) AS min_value, max(v) AS max_value FROM l GROUP BY run_id, column_name
UNION ALL
SELECT NULL, column_name, min(v), max(v) FROM l GROUP BY column_name

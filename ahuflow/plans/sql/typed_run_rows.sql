-- Source run rows with NaN channels as NULL.
SELECT run_id, step, CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS oat, CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END AS oah, CASE WHEN CAST(cdu1 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu1 END AS cdu1, CASE WHEN CAST(cdu2 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu2 END AS cdu2, CASE WHEN CAST(cdu3 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu3 END AS cdu3, CASE WHEN CAST(cdu4 AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu4 END AS cdu4, CASE WHEN CAST(fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fan END AS fan, CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS sat
FROM run_rows

-- Running cooling units per source row: the four unit flags added, NULL or NaN as 0.
SELECT row_id,
       CASE WHEN cdu1 IS NULL OR CAST(cdu1 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu1 END + CASE WHEN cdu2 IS NULL OR CAST(cdu2 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu2 END
       + CASE WHEN cdu3 IS NULL OR CAST(cdu3 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu3 END + CASE WHEN cdu4 IS NULL OR CAST(cdu4 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu4 END AS cdu
FROM run_rows

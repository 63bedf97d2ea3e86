-- run_rows oat taken as a scaled label and returned to physical units with 'field_label'.
WITH r AS (
  SELECT max(min_value) AS lo, max(max_value) AS hi FROM scaler_ranges WHERE scaler_name = 'field_label'
)
SELECT row_id, CASE WHEN oat IS NULL THEN NULL WHEN hi = lo THEN lo ELSE oat * (hi - lo) + lo END AS x
FROM run_rows, r

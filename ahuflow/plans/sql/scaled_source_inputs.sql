-- Simulator inputs (unit count, field fan coding, oat, oah) scaled by the stored
-- 'source_inputs' ranges, unclipped.
WITH x AS (
  SELECT row_id,
         CASE WHEN cdu1 IS NULL OR CAST(cdu1 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu1 END + CASE WHEN cdu2 IS NULL OR CAST(cdu2 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu2 END
         + CASE WHEN cdu3 IS NULL OR CAST(cdu3 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu3 END + CASE WHEN cdu4 IS NULL OR CAST(cdu4 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu4 END AS cdu,
         2 * fan AS fan, oat, oah
  FROM run_rows
)
SELECT row_id,
       CASE WHEN (SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'cdu') = (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'cdu') THEN 0.0 ELSE (cdu - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'cdu')) / ((SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'cdu') - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'cdu')) END AS cdu_s,
       CASE WHEN (SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'fan') = (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'fan') THEN 0.0 ELSE (fan - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'fan')) / ((SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'fan') - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'fan')) END AS fan_s,
       CASE WHEN (SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oat') = (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oat') THEN 0.0 ELSE (oat - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oat')) / ((SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oat') - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oat')) END AS oat_s,
       CASE WHEN (SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oah') = (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oah') THEN 0.0 ELSE (oah - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oah')) / ((SELECT max(max_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oah') - (SELECT max(min_value) FROM (SELECT DISTINCT * FROM scaler_ranges) WHERE scaler_name = 'source_inputs' AND column_name = 'oah')) END AS oah_s
FROM x

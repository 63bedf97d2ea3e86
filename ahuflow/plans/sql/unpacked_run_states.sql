-- Decoded simulator records without stop records or vectors of the wrong length, as named rows.
SELECT run_id, seq AS step, seconds,
       CASE WHEN CAST(state_values[1] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[1] END AS oat,
       CASE WHEN CAST(state_values[2] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[2] END AS oah,
       CASE WHEN CAST(state_values[3] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[3] END AS cdu1,
       CASE WHEN CAST(state_values[4] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[4] END AS cdu2,
       CASE WHEN CAST(state_values[5] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[5] END AS cdu3,
       CASE WHEN CAST(state_values[6] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[6] END AS cdu4,
       CASE WHEN CAST(state_values[7] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[7] END AS fan,
       CASE WHEN CAST(state_values[8] AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE state_values[8] END AS sat
FROM run_states WHERE stop_flag <> 1 AND len(state_values) = 8

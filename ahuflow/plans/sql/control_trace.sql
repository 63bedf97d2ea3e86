-- First 1,440 full-set test rows per asset: unit count back in physical units and fan state.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY ts) AS position
  FROM {{prepared_field_full}} WHERE split = 'test'
), r AS (
  SELECT max(min_value) AS lo, max(max_value) AS hi FROM scaler_ranges
  WHERE scaler_name = 'field_inputs' AND column_name = 'cdu'
)
SELECT asset_id, CAST(position AS INTEGER) AS position, ts, cdu_s * (hi - lo) + lo AS cdu,
       CASE WHEN fan = 2 THEN 'on' WHEN fan = 0 THEN 'off' END AS fan_state
FROM t, r WHERE position <= 1440

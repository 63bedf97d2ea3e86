-- Held action per live state record: the proposal at the latest 1,800-second boundary.
WITH s AS (
  SELECT state_id, run_id, seconds,
         CASE WHEN len(state_values) < 8 OR state_values[8] IS NULL
                   OR CAST(state_values[8] AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE CAST(((floor(state_values[8] * 10) % 6) + 6) % 6 AS INTEGER) END AS proposal
  FROM run_states WHERE stop_flag <> 1
), b AS (
  SELECT run_id, seconds AS bs, proposal FROM s WHERE seconds % 1800 = 0
)
SELECT s.state_id, s.run_id, s.seconds,
       CASE WHEN b.bs IS NULL THEN 0 ELSE b.proposal END AS held_action
FROM s ASOF LEFT JOIN b ON s.run_id = b.run_id AND s.seconds >= b.bs

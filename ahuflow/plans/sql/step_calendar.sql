-- Day of week and 10-minute step of day from elapsed simulator seconds (non-negative modulo).
WITH k AS (
  SELECT state_id, CAST(floor(seconds / 600) AS BIGINT) - 1 AS k FROM run_states
)
SELECT state_id,
       CAST(((CAST(floor(k / 144) AS BIGINT) % 7) + 7) % 7 AS INTEGER) AS day_of_week,
       CAST(((k % 144) + 144) % 144 AS INTEGER) AS step_of_day
FROM k

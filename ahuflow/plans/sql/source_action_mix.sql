-- Rows per simulator run and control action (NULL when no action matches), with shares.
WITH j AS (
  SELECT r.run_id, a.action_id
  FROM run_rows r LEFT JOIN action_space a
    ON a.units = [r.cdu1, r.cdu2, r.cdu3, r.cdu4] AND a.fan = r.fan
), n AS (
  SELECT run_id, action_id, count(*) AS n FROM j GROUP BY ALL
)
SELECT run_id, action_id, n, n / sum(n) OVER (PARTITION BY run_id) AS share FROM n

-- Exact Gaussian KDE of oat - label per rounded cdu level on the full test tail.
WITH v AS (
  SELECT CAST(round_even(cdu, 0) AS INTEGER) AS level, oat - label AS d
  FROM {{prepared_field_full}} WHERE split = 'test'
), st AS (
  SELECT level, count(*) AS n, stddev_samp(d) * pow(count(*), -0.2) AS h, min(d) AS mn, max(d) AS mx
  FROM v GROUP BY level HAVING count(*) >= 2 AND stddev_samp(d) > 0
), g AS (
  SELECT level, n, h, i AS grid_idx,
         (mn - 3 * h) + i * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS x
  FROM st, range(0, 200) r(i)
)
SELECT g.level, CAST(g.grid_idx AS INTEGER) AS grid_idx, g.x,
       sum(exp(-0.5 * ((g.x - v.d) / g.h) * ((g.x - v.d) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.level = g.level
GROUP BY g.level, g.grid_idx, g.x, g.n, g.h

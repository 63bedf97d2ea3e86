-- Exact Gaussian KDE of oat - sat per asset over all sensor readings.
WITH v AS (
  SELECT asset_id, d FROM (SELECT asset_id, CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END - CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS d FROM sensor_log) WHERE d IS NOT NULL
), st AS (
  SELECT asset_id, count(*) AS n, stddev_samp(d) * pow(count(*), -0.2) AS h, min(d) AS mn, max(d) AS mx
  FROM v GROUP BY asset_id HAVING count(*) >= 2 AND stddev_samp(d) > 0
), g AS (
  SELECT asset_id, n, h, i AS grid_idx,
         (mn - 3 * h) + i * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS x
  FROM st, range(0, 200) r(i)
)
SELECT g.asset_id, CAST(g.grid_idx AS INTEGER) AS grid_idx, g.x,
       sum(exp(-0.5 * ((g.x - v.d) / g.h) * ((g.x - v.d) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.asset_id = g.asset_id
GROUP BY g.asset_id, g.grid_idx, g.x, g.n, g.h

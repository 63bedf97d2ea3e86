-- CV(RMSE) and NMBE of a previous-reading forecast of supply-air temperature per asset.
WITH s AS (
  SELECT asset_id, CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS y,
         lag(CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END)
           OVER (PARTITION BY asset_id ORDER BY ts, reading_id) AS p
  FROM sensor_log
)
SELECT asset_id, count(*) FILTER (WHERE y IS NOT NULL AND p IS NOT NULL) AS n,
       100 * sqrt(avg((y - p) * (y - p)) FILTER (WHERE y IS NOT NULL AND p IS NOT NULL))
         / nullif(avg(y) FILTER (WHERE y IS NOT NULL AND p IS NOT NULL), 0) AS cv_rmse,
       100 * sum(y - p) FILTER (WHERE y IS NOT NULL AND p IS NOT NULL)
         / nullif(avg(y) FILTER (WHERE y IS NOT NULL AND p IS NOT NULL)
                  * (count(*) FILTER (WHERE y IS NOT NULL AND p IS NOT NULL) - 1), 0) AS nmbe
FROM s GROUP BY asset_id

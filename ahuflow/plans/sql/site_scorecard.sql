-- CV(RMSE) and NMBE of every valid stored network per site over the full test tail.
WITH p AS (
  SELECT s.site_id, p.model_name, p.label, p.pred
  FROM {{network_scores_full_test}} p
  JOIN (SELECT DISTINCT asset_id, site_id FROM sensor_log) s ON s.asset_id = p.asset_id
  WHERE p.label IS NOT NULL AND p.pred IS NOT NULL
)
SELECT site_id, model_name, count(*) AS n,
       100 * sqrt(avg((label - pred) * (label - pred))) / nullif(avg(label), 0) AS cv_rmse,
       100 * sum(label - pred) / nullif(avg(label) * (count(*) - 1), 0) AS nmbe
FROM p GROUP BY site_id, model_name

-- CV(RMSE) and NMBE of every valid stored network over the full test tail.
SELECT model_name, count(*) AS n,
       100 * sqrt(avg((label - pred) * (label - pred))) / nullif(avg(label), 0) AS cv_rmse,
       100 * sum(label - pred) / nullif(avg(label) * (count(*) - 1), 0) AS nmbe
FROM {{network_scores_full_test}}
WHERE label IS NOT NULL AND pred IS NOT NULL
GROUP BY model_name

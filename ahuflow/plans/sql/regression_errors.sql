-- MSE, RMSE and MAE of each valid network's scaled output per split of the full prepared table.
SELECT model_name, split, count(*) AS n, avg((label_s - z) * (label_s - z)) AS mse,
       sqrt(avg((label_s - z) * (label_s - z))) AS rmse, avg(abs(label_s - z)) AS mae
FROM {{network_scores_full}}
GROUP BY model_name, split

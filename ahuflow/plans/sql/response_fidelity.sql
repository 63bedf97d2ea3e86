-- Mean difference of the k-th smallest measured and predicted temperature drop, per model and level.
WITH d AS (
  SELECT model_name, CAST(round_even(cdu, 0) AS INTEGER) AS level, oat - label AS measured, oat - pred AS predicted
  FROM {{network_scores_full_test}}
), m AS (
  SELECT model_name, level, measured, row_number() OVER (PARTITION BY model_name, level ORDER BY measured) AS k FROM d
), p AS (
  SELECT model_name, level, predicted, row_number() OVER (PARTITION BY model_name, level ORDER BY predicted) AS k FROM d
)
SELECT model_name, level,
       level IN (SELECT CAST(round_even(cdu, 0) AS INTEGER) FROM control_log
                 WHERE sheet = 'on_off' AND cdu IS NOT NULL AND CAST(cdu AS VARCHAR) NOT IN ('nan', '-nan')) AS seen,
       count(*) AS n, avg(abs(measured - predicted)) AS distance, avg(predicted) - avg(measured) AS bias
FROM m JOIN p USING (model_name, level, k)
GROUP BY model_name, level

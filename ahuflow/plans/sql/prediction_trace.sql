-- First 1,440 full-set test rows per asset with the deficient model's prediction.
WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY ts) AS position
  FROM {{network_scores_full_test}} WHERE model_name = 'deficient_field'
)
SELECT asset_id, CAST(position AS INTEGER) AS position, ts, label AS measured, pred AS predicted
FROM t WHERE position <= 1440

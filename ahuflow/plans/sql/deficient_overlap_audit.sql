-- Deficient training rows at or after the first full-set test minute of the same asset.
WITH f AS (
  SELECT asset_id, min(ts) FILTER (WHERE split = 'test') AS first_test
  FROM {{field_splits}} WHERE sheet = 'origin' GROUP BY asset_id
), d AS (
  SELECT asset_id, ts, split FROM {{field_splits}} WHERE sheet = 'on_off'
)
SELECT d.asset_id, count(*) FILTER (WHERE d.split = 'train') AS deficient_train,
       count(*) FILTER (WHERE d.split = 'train' AND d.ts >= f.first_test) AS overlap
FROM d JOIN f ON f.asset_id = d.asset_id
GROUP BY d.asset_id

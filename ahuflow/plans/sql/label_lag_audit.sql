-- Labelled full-set rows whose label is not exactly ten minutes ahead, per asset.
WITH g AS (
  SELECT asset_id, (epoch_us(label_ts) - epoch_us(ts)) // 60000000 AS lag FROM {{field_splits}}
  WHERE sheet = 'origin'
)
SELECT asset_id, count(*) AS labelled, count(*) FILTER (WHERE lag <> 10) AS off_lag,
       max(lag) AS max_lag_minutes
FROM g GROUP BY asset_id

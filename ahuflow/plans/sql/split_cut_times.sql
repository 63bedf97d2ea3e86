-- Where each asset's chronological train/test cut falls, per control sheet.
SELECT asset_id, sheet, count(*) AS n, count(*) FILTER (WHERE split = 'test') AS n_test,
       min(ts) FILTER (WHERE split = 'test') AS first_test_ts,
       max(ts) FILTER (WHERE split = 'train') AS last_train_ts
FROM {{field_splits}}
GROUP BY asset_id, sheet

-- Every valid stored network applied to the full test tail: one row per (asset_id, ts,
-- model_name) with the unscaled prediction.
SELECT asset_id, ts, label, model_name, pred, cdu, oat FROM {{network_scores_full}} WHERE split = 'test'

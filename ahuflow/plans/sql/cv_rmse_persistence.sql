-- CV(RMSE) of a previous-reading forecast per asset.
SELECT asset_id, n, cv_rmse FROM {{persistence_errors}}

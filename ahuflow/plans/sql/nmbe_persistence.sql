-- NMBE of a previous-reading forecast per asset.
SELECT asset_id, n, nmbe FROM {{persistence_errors}}

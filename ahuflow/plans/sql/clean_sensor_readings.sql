-- Sensor readings with NaN as NULL and re-exported copies kept once (earliest arrival, then
-- smallest reading id).
SELECT reading_id, site_id, asset_id, ts, oat, oah, sat, ingested_at FROM {{sensor_minutes}}
QUALIFY row_number() OVER (PARTITION BY asset_id, ts, oat, oah, sat, source_file
                           ORDER BY ingested_at, reading_id) = 1

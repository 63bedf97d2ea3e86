-- Feature channels and the supply-air label of every reading, values unchanged.
SELECT asset_id, ts, oat, oah, sat AS sat_10min FROM sensor_log

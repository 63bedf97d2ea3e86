-- Outdoor minus supply-air temperature per reading, NULL when either is missing.
SELECT reading_id, CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END - CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS delta_t FROM sensor_log

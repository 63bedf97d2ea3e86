-- Readings with all three channels present (neither NULL nor NaN).
SELECT reading_id, oat, oah, sat FROM sensor_log
WHERE oat IS NOT NULL AND oah IS NOT NULL AND sat IS NOT NULL
  AND CAST(oat AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(oah AS VARCHAR) NOT IN ('nan', '-nan')
  AND CAST(sat AS VARCHAR) NOT IN ('nan', '-nan')

-- Full-set control rows whose unit count is exactly 0 or 4.
SELECT control_id, asset_id, ts, cdu, fan FROM control_log
WHERE sheet = 'origin' AND cdu IN (0, 4) AND CAST(cdu AS VARCHAR) NOT IN ('nan', '-nan')

-- Full-set control rows with a valid unit count (0 to 4) and fan state (0 or 2).
SELECT control_id, asset_id, ts, cdu, fan FROM control_log
WHERE sheet = 'origin' AND cdu IN (0, 1, 2, 3, 4) AND fan IN (0, 2)
  AND CAST(cdu AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(fan AS VARCHAR) NOT IN ('nan', '-nan')

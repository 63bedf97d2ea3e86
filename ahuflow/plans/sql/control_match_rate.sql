-- Share of each asset's distinct sensor minutes that find a control row, per sheet.
WITH m AS (
  SELECT DISTINCT asset_id, minute FROM {{sensor_minutes}}
), sh AS (
  SELECT DISTINCT sheet FROM control_log
), c AS (
  SELECT DISTINCT asset_id, sheet, ts FROM control_log
)
SELECT m.asset_id, sh.sheet, count(*) AS minutes, count(c.ts) AS matched, count(c.ts) / count(*) AS rate
FROM m CROSS JOIN sh
LEFT JOIN c ON c.asset_id = m.asset_id AND c.sheet = sh.sheet AND c.ts = m.minute
GROUP BY m.asset_id, sh.sheet

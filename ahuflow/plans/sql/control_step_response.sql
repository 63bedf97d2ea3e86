-- Mean measured temperature drop in each of the 30 minutes after a change in running units.
WITH c AS (
  SELECT asset_id, ts, control_id, CAST(round_even(cdu, 0) AS INTEGER) AS level FROM control_log
  WHERE sheet = 'origin' AND cdu IS NOT NULL AND CAST(cdu AS VARCHAR) NOT IN ('nan', '-nan')
), l AS (
  SELECT *, lag(level) OVER (PARTITION BY asset_id ORDER BY ts, control_id) AS from_level FROM c
), w AS (
  SELECT asset_id, ts, from_level, level AS to_level FROM l WHERE from_level <> level
  QUALIFY row_number() OVER (PARTITION BY asset_id, ts ORDER BY control_id DESC) = 1
), m AS (
  SELECT s.asset_id, r.minute, s.oat - s.sat AS drop_ FROM sensor_log s JOIN {{round_time}} r USING (reading_id)
  QUALIFY row_number() OVER (PARTITION BY s.asset_id, r.minute ORDER BY s.ts, s.reading_id) = 1
), j AS (
  SELECT w.from_level, w.to_level, CAST((epoch_us(m.minute) - epoch_us(w.ts)) // 60000000 AS INTEGER) AS minute, m.drop_
  FROM m ASOF JOIN w ON w.asset_id = m.asset_id AND w.ts <= m.minute
  WHERE m.drop_ IS NOT NULL AND CAST(m.drop_ AS VARCHAR) NOT IN ('nan', '-nan')
)
SELECT from_level, to_level, minute, count(*) AS n, avg(drop_) AS mean_drop
FROM j WHERE minute < 30 GROUP BY from_level, to_level, minute

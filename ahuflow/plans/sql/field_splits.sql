-- Labelled, chronologically split field rows of both control sheets ('origin' is the full
-- set, 'on_off' the deficient one), before scaling.
WITH d AS (
  SELECT * FROM {{sensor_minutes}}
  WHERE minute >= TIMESTAMP '2021-07-30 00:00:00' AND minute < TIMESTAMP '2021-09-18 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY asset_id, minute ORDER BY ts, reading_id) = 1
), c AS (
  SELECT sheet, asset_id, ts, CASE WHEN CAST(cdu AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE cdu END AS cdu, CASE WHEN CAST(fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fan END AS fan
  FROM control_log WHERE sheet IN ('origin', 'on_off')
), j AS (
  SELECT c.sheet, d.asset_id, d.minute AS ts, c.cdu, c.fan, d.oat, d.oah, d.sat
  FROM d JOIN c ON c.asset_id = d.asset_id AND c.ts = d.minute
  WHERE c.cdu IS NOT NULL AND c.fan IS NOT NULL AND d.oat IS NOT NULL AND d.oah IS NOT NULL
    AND d.sat IS NOT NULL
), l AS (
  SELECT *, lead(sat, 10) OVER w AS label, lead(ts, 10) OVER w AS label_ts
  FROM j WINDOW w AS (PARTITION BY sheet, asset_id ORDER BY ts)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY sheet, asset_id ORDER BY ts) AS pos,
            count(*) OVER (PARTITION BY sheet, asset_id) AS n
  FROM l WHERE label IS NOT NULL
)
SELECT sheet, asset_id, ts, cdu, fan, oat, oah, sat, label, label_ts,
       CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM k

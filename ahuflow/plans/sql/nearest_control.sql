-- The 'origin' control row closest in time to every sensor reading, within 60 seconds.
WITH c AS (
  SELECT asset_id, ts AS control_ts, control_id, CASE WHEN CAST(cdu AS VARCHAR) NOT IN ('nan', '-nan') THEN cdu END AS cdu,
         CASE WHEN CAST(fan AS VARCHAR) NOT IN ('nan', '-nan') THEN fan END AS fan
  FROM control_log WHERE sheet = 'origin'
), m AS (
  SELECT s.reading_id, s.asset_id, s.ts, c.control_id, epoch_us(c.control_ts) - epoch_us(s.ts) AS offset_us, c.cdu, c.fan
  FROM sensor_log s LEFT JOIN c ON c.asset_id = s.asset_id
   AND c.control_ts BETWEEN s.ts - INTERVAL 60 SECONDS AND s.ts + INTERVAL 60 SECONDS
)
SELECT * FROM m QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY abs(offset_us), offset_us, control_id) = 1

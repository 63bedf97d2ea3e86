-- Full prepared field table (sheet 'origin', stored field ranges), in DuckDB SQL.
WITH s AS (
  SELECT reading_id, asset_id, ts,
         CASE WHEN oat::VARCHAR IN ('nan', '-nan') THEN NULL ELSE oat END AS oat,
         CASE WHEN oah::VARCHAR IN ('nan', '-nan') THEN NULL ELSE oah END AS oah,
         CASE WHEN sat::VARCHAR IN ('nan', '-nan') THEN NULL ELSE sat END AS sat,
         epoch_us(ts) AS us
  FROM sensor_log
), q AS (
  SELECT *, (us - (((us % 60000000) + 60000000) % 60000000)) // 60000000 AS whole,
            ((us % 60000000) + 60000000) % 60000000 AS rem
  FROM s
), m AS (
  SELECT *, make_timestamp((whole + CASE WHEN rem > 30000000 OR (rem = 30000000 AND whole % 2 <> 0)
                                         THEN 1 ELSE 0 END) * 60000000) AS minute
  FROM q
), d AS (
  SELECT * FROM m
  WHERE minute >= TIMESTAMP '2021-07-30 00:00:00' AND minute < TIMESTAMP '2021-09-18 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY asset_id, minute ORDER BY ts, reading_id) = 1
), c AS (
  SELECT asset_id, ts,
         CASE WHEN cdu::VARCHAR IN ('nan', '-nan') THEN NULL ELSE cdu END AS cdu,
         CASE WHEN fan::VARCHAR IN ('nan', '-nan') THEN NULL ELSE fan END AS fan
  FROM control_log WHERE sheet = 'origin'
), j AS (
  SELECT d.asset_id, d.minute AS ts, c.cdu, c.fan, d.oat, d.oah, d.sat
  FROM d JOIN c ON c.asset_id = d.asset_id AND c.ts = d.minute
  WHERE c.cdu IS NOT NULL AND c.fan IS NOT NULL AND d.oat IS NOT NULL AND d.oah IS NOT NULL
    AND d.sat IS NOT NULL
), l AS (
  SELECT *, lead(sat, 10) OVER w AS label, lead(ts, 10) OVER w AS label_ts
  FROM j WINDOW w AS (PARTITION BY asset_id ORDER BY ts)
), k AS (
  SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY ts) AS pos,
            count(*) OVER (PARTITION BY asset_id) AS n
  FROM l WHERE label IS NOT NULL
), r AS (
  SELECT DISTINCT scaler_name, position, column_name, min_value, max_value FROM scaler_ranges
), rng AS (
  SELECT max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'cdu' THEN min_value END) AS cdu_lo,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'cdu' THEN max_value END) AS cdu_hi,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'fan' THEN min_value END) AS fan_lo,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'fan' THEN max_value END) AS fan_hi,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'oat' THEN min_value END) AS oat_lo,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'oat' THEN max_value END) AS oat_hi,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'oah' THEN min_value END) AS oah_lo,
         max(CASE WHEN scaler_name = 'field_inputs' AND column_name = 'oah' THEN max_value END) AS oah_hi,
         max(CASE WHEN scaler_name = 'field_label' THEN min_value END) AS lab_lo,
         max(CASE WHEN scaler_name = 'field_label' THEN max_value END) AS lab_hi
  FROM r
)
SELECT asset_id, ts, cdu, fan, oat, oah, sat, label, label_ts,
       CASE WHEN cdu_hi = cdu_lo THEN 0.0 ELSE (cdu - cdu_lo) / (cdu_hi - cdu_lo) END AS cdu_s,
       CASE WHEN fan_hi = fan_lo THEN 0.0 ELSE (fan - fan_lo) / (fan_hi - fan_lo) END AS fan_s,
       CASE WHEN oat_hi = oat_lo THEN 0.0 ELSE (oat - oat_lo) / (oat_hi - oat_lo) END AS oat_s,
       CASE WHEN oah_hi = oah_lo THEN 0.0 ELSE (oah - oah_lo) / (oah_hi - oah_lo) END AS oah_s,
       CASE WHEN lab_hi = lab_lo THEN 0.0 ELSE (label - lab_lo) / (lab_hi - lab_lo) END AS label_s,
       CASE WHEN pos > n - ceil(0.2 * n) THEN 'test' ELSE 'train' END AS split
FROM k, rng

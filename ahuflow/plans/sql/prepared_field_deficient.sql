-- Deficient prepared field table (sheet 'on_off'), scaled with ranges fitted over all of its
-- kept rows.
WITH k AS (
  SELECT * FROM {{field_splits}} WHERE sheet = 'on_off'
), rng AS (
  SELECT min(cdu) AS cdu_lo, max(cdu) AS cdu_hi,
         min(fan) AS fan_lo, max(fan) AS fan_hi,
         min(oat) AS oat_lo, max(oat) AS oat_hi,
         min(oah) AS oah_lo, max(oah) AS oah_hi,
         min(label) AS label_lo, max(label) AS label_hi
  FROM k
)
SELECT asset_id, ts, cdu, fan, oat, oah, sat, label, label_ts,
       CASE WHEN cdu_hi = cdu_lo THEN 0.0 ELSE (cdu - cdu_lo) / (cdu_hi - cdu_lo) END AS cdu_s,
       CASE WHEN fan_hi = fan_lo THEN 0.0 ELSE (fan - fan_lo) / (fan_hi - fan_lo) END AS fan_s,
       CASE WHEN oat_hi = oat_lo THEN 0.0 ELSE (oat - oat_lo) / (oat_hi - oat_lo) END AS oat_s,
       CASE WHEN oah_hi = oah_lo THEN 0.0 ELSE (oah - oah_lo) / (oah_hi - oah_lo) END AS oah_s,
       CASE WHEN label_hi = label_lo THEN 0.0 ELSE (label - label_lo) / (label_hi - label_lo) END AS label_s,
       split
FROM k, rng

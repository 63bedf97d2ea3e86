-- Simulator runs on the field's inputs, scaled with their own ranges; the last 30% of all rows
-- in (run_id, step) order are the test split.
WITH r AS (
  SELECT run_id, step,
         CASE WHEN cdu1 IS NULL OR CAST(cdu1 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu1 END + CASE WHEN cdu2 IS NULL OR CAST(cdu2 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu2 END
         + CASE WHEN cdu3 IS NULL OR CAST(cdu3 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu3 END + CASE WHEN cdu4 IS NULL OR CAST(cdu4 AS VARCHAR) IN ('nan', '-nan') THEN 0.0 ELSE cdu4 END AS cdu,
         2 * CASE WHEN CAST(fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fan END AS fan, CASE WHEN CAST(oat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oat END AS oat, CASE WHEN CAST(oah AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE oah END AS oah, CASE WHEN CAST(sat AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sat END AS label
  FROM run_rows
), k AS (
  SELECT *, row_number() OVER (ORDER BY run_id, step) AS pos, count(*) OVER () AS n FROM r
), rng AS (
  SELECT min(cdu) AS cdu_lo, max(cdu) AS cdu_hi,
         min(fan) AS fan_lo, max(fan) AS fan_hi,
         min(oat) AS oat_lo, max(oat) AS oat_hi,
         min(oah) AS oah_lo, max(oah) AS oah_hi,
         min(label) AS label_lo, max(label) AS label_hi
  FROM r
)
SELECT run_id, step, cdu, fan, oat, oah, label,
       CASE WHEN cdu_hi = cdu_lo THEN 0.0 ELSE (cdu - cdu_lo) / (cdu_hi - cdu_lo) END AS cdu_s,
       CASE WHEN fan_hi = fan_lo THEN 0.0 ELSE (fan - fan_lo) / (fan_hi - fan_lo) END AS fan_s,
       CASE WHEN oat_hi = oat_lo THEN 0.0 ELSE (oat - oat_lo) / (oat_hi - oat_lo) END AS oat_s,
       CASE WHEN oah_hi = oah_lo THEN 0.0 ELSE (oah - oah_lo) / (oah_hi - oah_lo) END AS oah_s,
       CASE WHEN label_hi = label_lo THEN 0.0 ELSE (label - label_lo) / (label_hi - label_lo) END AS label_s,
       CASE WHEN pos > n - ceil(0.3 * n) THEN 'test' ELSE 'train' END AS split
FROM k, rng

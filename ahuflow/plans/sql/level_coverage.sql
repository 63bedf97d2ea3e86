-- Control rows per asset, sheet and rounded level, with the level's share.
WITH c AS (
  SELECT asset_id, sheet,
         CASE WHEN cdu IS NULL OR CAST(cdu AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE CAST(round_even(cdu, 0) AS INTEGER) END AS level
  FROM control_log
), n AS (
  SELECT asset_id, sheet, level, count(*) AS n FROM c GROUP BY ALL
)
SELECT asset_id, sheet, level, n, n / sum(n) OVER (PARTITION BY asset_id, sheet) AS share FROM n

-- Temperature drop of each control level over that of level 0, plain and within equal weather.
WITH r AS (
  SELECT asset_id, floor(oat) AS warmth, floor(oah / 10) AS damp, CAST(round_even(cdu, 0) AS INTEGER) AS level, oat - label AS drop_
  FROM {{prepared_field_full}}
), idle AS (
  SELECT asset_id, warmth, damp, avg(drop_) AS idle FROM r WHERE level = 0 GROUP BY asset_id, warmth, damp
)
SELECT level, count(*) AS n, count(idle) AS n_matched,
       avg(drop_) - (SELECT avg(drop_) FROM r WHERE level = 0) AS raw_effect, avg(drop_ - idle) AS effect
FROM r LEFT JOIN idle USING (asset_id, warmth, damp)
WHERE level <> 0 GROUP BY level

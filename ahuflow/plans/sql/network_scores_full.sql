-- Every valid 4-30-30-30-1 style network (four layers, relu then linear) applied to every
-- row of the full prepared table: one row per (asset_id, ts, model_name) with the scaled output z
-- and the unscaled prediction.
WITH t AS (
  SELECT * FROM {{prepared_field_full}}
), lay AS (
  SELECT DISTINCT ON (model_name, layer) model_name, layer, activation, kernel, bias FROM model_layers
), valid AS (
  SELECT model_name FROM lay GROUP BY model_name
  HAVING count(*) = 4 AND min(layer) = 0 AND max(layer) = 3
     AND bool_and(CASE WHEN layer = 3 THEN activation = 'linear' ELSE activation = 'relu' END)
     AND max(CASE WHEN layer = 0 THEN len(kernel) END) = 4
     AND max(CASE WHEN layer = 3 THEN len(bias) END) = 1
), lab AS (
  SELECT max(min_value) AS lo, max(max_value) AS hi FROM scaler_ranges WHERE scaler_name = 'field_label'
), h0 AS (
  SELECT t.asset_id, t.ts, t.split, t.cdu, t.oat, t.label, t.label_s, v.model_name,
         [t.cdu_s, t.fan_s, t.oat_s, t.oah_s] AS h
  FROM t, valid v
), h1 AS (
  SELECT h0.asset_id, h0.ts, h0.split, h0.cdu, h0.oat, h0.label, h0.label_s, h0.model_name,
         [greatest(list_sum([h0.h[i] * l.kernel[i][j] FOR i IN range(1, len(h0.h) + 1)]) + l.bias[j], 0)
          FOR j IN range(1, len(l.bias) + 1)] AS h
  FROM h0 JOIN lay l ON l.model_name = h0.model_name AND l.layer = 0
),
h2 AS (
  SELECT h1.asset_id, h1.ts, h1.split, h1.cdu, h1.oat, h1.label, h1.label_s, h1.model_name,
         [greatest(list_sum([h1.h[i] * l.kernel[i][j] FOR i IN range(1, len(h1.h) + 1)]) + l.bias[j], 0)
          FOR j IN range(1, len(l.bias) + 1)] AS h
  FROM h1 JOIN lay l ON l.model_name = h1.model_name AND l.layer = 1
),
h3 AS (
  SELECT h2.asset_id, h2.ts, h2.split, h2.cdu, h2.oat, h2.label, h2.label_s, h2.model_name,
         [greatest(list_sum([h2.h[i] * l.kernel[i][j] FOR i IN range(1, len(h2.h) + 1)]) + l.bias[j], 0)
          FOR j IN range(1, len(l.bias) + 1)] AS h
  FROM h2 JOIN lay l ON l.model_name = h2.model_name AND l.layer = 2
), z AS (
  SELECT h3.asset_id, h3.ts, h3.split, h3.cdu, h3.oat, h3.label, h3.label_s, h3.model_name,
         list_sum([h3.h[i] * l.kernel[i][1] FOR i IN range(1, len(h3.h) + 1)]) + l.bias[1] AS z
  FROM h3 JOIN lay l ON l.model_name = h3.model_name AND l.layer = 3
)
SELECT z.*, z.z * (lab.hi - lab.lo) + lab.lo AS pred FROM z, lab

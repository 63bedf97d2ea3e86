-- Every valid stored network applied to every aligned full-set field reading with complete
-- inputs: one row per (reading_id, model_name) with the unscaled prediction.
WITH lay AS (
  SELECT DISTINCT ON (model_name, layer) model_name, layer, activation, kernel, bias FROM model_layers
), valid AS (
  SELECT model_name FROM lay GROUP BY model_name
  HAVING count(*) = 4 AND min(layer) = 0 AND max(layer) = 3
     AND bool_and(CASE WHEN layer = 3 THEN activation = 'linear' ELSE activation = 'relu' END)
     AND max(CASE WHEN layer = 0 THEN len(kernel) END) = 4
     AND max(CASE WHEN layer = 3 THEN len(bias) END) = 1
), lab AS (
  SELECT max(min_value) AS lo, max(max_value) AS hi FROM scaler_ranges WHERE scaler_name = 'field_label'
), rows AS (
  SELECT s.reading_id, CASE WHEN CAST(c.cdu AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE c.cdu END AS cdu, CASE WHEN CAST(c.fan AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE c.fan END AS fan, s.oat, s.oah
  FROM {{sensor_minutes}} s
  JOIN control_log c ON c.sheet = 'origin' AND c.asset_id = s.asset_id AND c.ts = s.minute
), inputs AS (
  SELECT * FROM rows WHERE cdu IS NOT NULL AND fan IS NOT NULL AND oat IS NOT NULL AND oah IS NOT NULL
), rng AS (
  SELECT column_name, max(min_value) AS lo, max(max_value) AS hi FROM scaler_ranges
  WHERE scaler_name = 'field_inputs' GROUP BY column_name
), sc AS (
  SELECT i.reading_id,
         [CASE WHEN c.hi = c.lo THEN 0.0 ELSE (i.cdu - c.lo) / (c.hi - c.lo) END,
          CASE WHEN f.hi = f.lo THEN 0.0 ELSE (i.fan - f.lo) / (f.hi - f.lo) END,
          CASE WHEN a.hi = a.lo THEN 0.0 ELSE (i.oat - a.lo) / (a.hi - a.lo) END,
          CASE WHEN h.hi = h.lo THEN 0.0 ELSE (i.oah - h.lo) / (h.hi - h.lo) END] AS x
  FROM inputs i, (SELECT * FROM rng WHERE column_name = 'cdu') c, (SELECT * FROM rng WHERE column_name = 'fan') f,
       (SELECT * FROM rng WHERE column_name = 'oat') a, (SELECT * FROM rng WHERE column_name = 'oah') h
), h0 AS (
  SELECT sc.reading_id, v.model_name, sc.x AS h FROM sc, valid v
), h1 AS (
  SELECT h0.reading_id, h0.model_name,
         [greatest(list_sum([h0.h[i] * l.kernel[i][j] FOR i IN range(1, len(h0.h) + 1)]) + l.bias[j], 0)
          FOR j IN range(1, len(l.bias) + 1)] AS h
  FROM h0 JOIN lay l ON l.model_name = h0.model_name AND l.layer = 0
),
h2 AS (
  SELECT h1.reading_id, h1.model_name,
         [greatest(list_sum([h1.h[i] * l.kernel[i][j] FOR i IN range(1, len(h1.h) + 1)]) + l.bias[j], 0)
          FOR j IN range(1, len(l.bias) + 1)] AS h
  FROM h1 JOIN lay l ON l.model_name = h1.model_name AND l.layer = 1
),
h3 AS (
  SELECT h2.reading_id, h2.model_name,
         [greatest(list_sum([h2.h[i] * l.kernel[i][j] FOR i IN range(1, len(h2.h) + 1)]) + l.bias[j], 0)
          FOR j IN range(1, len(l.bias) + 1)] AS h
  FROM h2 JOIN lay l ON l.model_name = h2.model_name AND l.layer = 2
)
SELECT h3.reading_id, h3.model_name,
       (list_sum([h3.h[i] * l.kernel[i][1] FOR i IN range(1, len(h3.h) + 1)]) + l.bias[1])
         * (lab.hi - lab.lo) + lab.lo AS pred
FROM h3 JOIN lay l ON l.model_name = h3.model_name AND l.layer = 3, lab

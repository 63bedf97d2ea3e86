-- Every valid stored network applied to the weather of all test rows under every action.
WITH lay AS (
  SELECT DISTINCT ON (model_name, layer) model_name, layer, kernel, bias FROM model_layers
  WHERE model_name IN (SELECT model_name FROM {{network_scores_full}})
), r AS (
  SELECT max(min_value) FILTER (column_name = 'cdu') AS cdu_lo, max(max_value) FILTER (column_name = 'cdu') AS cdu_hi,
         max(min_value) FILTER (column_name = 'fan') AS fan_lo, max(max_value) FILTER (column_name = 'fan') AS fan_hi
  FROM scaler_ranges WHERE scaler_name = 'field_inputs'
), lab AS (
  SELECT max(min_value) AS lo, max(max_value) AS hi FROM scaler_ranges WHERE scaler_name = 'field_label'
), a AS (
  SELECT DISTINCT ON (action_id) action_id, CAST(list_sum(units) AS INTEGER) AS cdu, CAST(2 * fan AS INTEGER) AS fan FROM action_space
), h0 AS (
  SELECT l.model_name, a.action_id, a.cdu, a.fan, t.oat,
         [(a.cdu - cdu_lo) / (cdu_hi - cdu_lo), (a.fan - fan_lo) / (fan_hi - fan_lo), t.oat_s, t.oah_s] AS h
  FROM {{prepared_field_full}} t, a, r, (SELECT DISTINCT model_name FROM lay) l WHERE t.split = 'test'
), h1 AS (
  SELECT h0.* EXCLUDE (h), [greatest(list_dot_product(h, [k[j] FOR k IN kernel]) + bias[j], 0) FOR j IN range(1, len(bias) + 1)] AS h
  FROM h0 JOIN lay ON lay.model_name = h0.model_name AND layer = 0
), h2 AS (
  SELECT h1.* EXCLUDE (h), [greatest(list_dot_product(h, [k[j] FOR k IN kernel]) + bias[j], 0) FOR j IN range(1, len(bias) + 1)] AS h
  FROM h1 JOIN lay ON lay.model_name = h1.model_name AND layer = 1
), h3 AS (
  SELECT h2.* EXCLUDE (h), [greatest(list_dot_product(h, [k[j] FOR k IN kernel]) + bias[j], 0) FOR j IN range(1, len(bias) + 1)] AS h
  FROM h2 JOIN lay ON lay.model_name = h2.model_name AND layer = 2
), d AS (
  SELECT h3.model_name, action_id, cdu, fan, oat - ((list_dot_product(h, [k[1] FOR k IN kernel]) + bias[1]) * (hi - lo) + lo) AS drop_
  FROM lab, h3 JOIN lay ON lay.model_name = h3.model_name AND layer = 3
)
SELECT model_name, action_id, cdu, fan, count(*) AS n, avg(drop_) AS mean_drop, min(drop_) AS min_drop, max(drop_) AS max_drop
FROM d GROUP BY model_name, action_id, cdu, fan

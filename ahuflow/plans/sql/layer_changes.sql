-- Layer-by-layer comparison of 'simulated_source' (a) with 'deficient_field' (b): equal shapes,
-- the largest absolute weight difference, and whether the layer changed.
WITH a AS (
  SELECT DISTINCT ON (layer) layer, kernel, bias FROM model_layers WHERE model_name = 'simulated_source'
), b AS (
  SELECT DISTINCT ON (layer) layer, kernel, bias FROM model_layers WHERE model_name = 'deficient_field'
), j AS (
  SELECT coalesce(a.layer, b.layer) AS layer, a.kernel AS ak, a.bias AS ab, b.kernel AS bk, b.bias AS bb,
         a.layer IS NOT NULL AND b.layer IS NOT NULL AND len(a.kernel) = len(b.kernel)
         AND len(a.bias) = len(b.bias)
         AND [len(r) FOR r IN a.kernel] = [len(r) FOR r IN b.kernel] AS same_shape
  FROM a FULL OUTER JOIN b ON a.layer = b.layer
), f AS (
  SELECT layer, same_shape, flatten(ak) || ab AS fa, flatten(bk) || bb AS fb FROM j
), d AS (
  SELECT layer, same_shape,
         CASE WHEN same_shape THEN list_max([abs(fa[i] - fb[i]) FOR i IN range(1, len(fa) + 1)]) END AS max_abs_diff
  FROM f
)
SELECT CAST(layer AS INTEGER) AS layer, same_shape, max_abs_diff,
       NOT same_shape OR max_abs_diff > 0 AS changed
FROM d

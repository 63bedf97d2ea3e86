-- Shape, activation and finiteness check of every stored network (copies of a layer row once).
WITH lay AS (
  SELECT DISTINCT ON (model_name, layer) model_name, layer, activation, kernel, bias FROM model_layers
), o AS (
  SELECT *, row_number() OVER w - 1 AS expected_layer,
         lag(len(bias)) OVER w AS prev_width,
         count(*) OVER (PARTITION BY model_name) AS n,
         max(CASE WHEN layer = 0 THEN len(kernel) END) OVER (PARTITION BY model_name) AS in_width
  FROM lay WINDOW w AS (PARTITION BY model_name ORDER BY layer)
), c AS (
  SELECT *,
         layer = expected_layer
         AND len(kernel) = coalesce(prev_width, in_width)
         AND len(list_filter(kernel, lambda r: r IS NULL OR len(r) <> len(bias))) = 0
         AND activation = CASE WHEN expected_layer = n - 1 THEN 'linear' ELSE 'relu' END
         AND len(list_filter(flatten(kernel) || bias,
                             lambda x: x IS NULL OR CAST(x AS VARCHAR) IN ('nan', '-nan', 'inf', '-inf'))) = 0
           AS layer_ok
  FROM o
)
SELECT model_name, CAST(count(*) AS INTEGER) AS n_layers, CAST(max(in_width) AS INTEGER) AS in_width,
       list(CAST(len(bias) AS INTEGER) ORDER BY layer) AS widths, coalesce(bool_and(layer_ok), false) AS ok
FROM c GROUP BY model_name

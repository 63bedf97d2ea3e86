-- The stored layer table, one row per (model_name, layer).
SELECT DISTINCT ON (model_name, layer) model_name, layer, activation, kernel, bias FROM model_layers

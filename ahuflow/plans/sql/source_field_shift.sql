-- Largest difference between the shares of simulated and measured values at or below any number.
WITH t AS (
  SELECT true AS simulated, cdu, oat, oah, label FROM {{prepared_source}}
  UNION ALL
  SELECT false, cdu, oat, oah, label FROM {{prepared_field_full}}
), v AS (
  SELECT simulated, CAST(round_even(cdu, 0) AS INTEGER) AS level, unnest(['oat', 'oah', 'label', 'drop']) AS channel,
         unnest([oat, oah, label, oat - label]) AS value
  FROM t
), s AS (
  SELECT channel, level, count(value) FILTER (simulated) AS n_source, count(value) FILTER (NOT simulated) AS n_field,
         avg(value) FILTER (simulated) AS mean_source, avg(value) FILTER (NOT simulated) AS mean_field
  FROM v GROUP BY channel, level
), c AS (
  SELECT channel, level, count(*) FILTER (simulated) OVER (PARTITION BY channel, level ORDER BY value) AS a,
         count(*) FILTER (NOT simulated) OVER (PARTITION BY channel, level ORDER BY value) AS b
  FROM v WHERE value IS NOT NULL
)
SELECT s.*, (SELECT max(abs(c.a / nullif(s.n_source, 0) - c.b / nullif(s.n_field, 0)))
             FROM c WHERE c.channel = s.channel AND c.level = s.level) AS shift
FROM s

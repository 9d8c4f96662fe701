-- Series dates with two or more distinct valid values.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
)
SELECT panel_id, series, fecha, count(DISTINCT valor) AS n_values, min(valor) AS min_valor,
       max(valor) AS max_valor, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM valid GROUP BY panel_id, series, fecha HAVING count(DISTINCT valor) >= 2

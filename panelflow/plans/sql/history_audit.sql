-- Stored values that today's whole histories no longer hold.
WITH run AS MATERIALIZED {{run_observations}},
facts AS (
  SELECT DISTINCT r.panel_id, r.fecha, c.series, r.valor
  FROM run r JOIN series_catalog c USING (code) WHERE r.fecha IS NOT NULL AND r.valor IS NOT NULL
),
current_values AS (
  SELECT panel_id, fecha, series, max(valor) AS current_valor FROM facts GROUP BY ALL
)
SELECT s.panel_id, s.fecha, s.series, s.valor,
       CASE WHEN c.current_valor IS NULL THEN 'withdrawn' ELSE 'revised' END AS change,
       c.current_valor
FROM {{stored_cells}} s LEFT JOIN current_values c USING (panel_id, fecha, series)
WHERE s.panel_id IN (SELECT panel_id FROM run)
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.panel_id = s.panel_id AND f.fecha = s.fecha
                  AND f.series = s.series AND f.valor = s.valor)

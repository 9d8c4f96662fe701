-- Registered panels' catalog series without any valid value.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
)
SELECT p.panel_id, c.position, c.series
FROM panels p CROSS JOIN series_catalog c
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.panel_id = p.panel_id AND v.position = c.position)

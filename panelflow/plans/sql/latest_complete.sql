-- Each panel's greatest complete date.
WITH facts AS (
  SELECT DISTINCT o.panel_id, o.fecha, c.position
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
)
SELECT panel_id, max(fecha) AS last_complete FROM (
  SELECT panel_id, fecha FROM facts GROUP BY panel_id, fecha HAVING count(*) = 18)
GROUP BY panel_id

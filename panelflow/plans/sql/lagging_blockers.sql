-- Series that alone keep a date incomplete.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
),
present AS (SELECT DISTINCT panel_id, fecha, position FROM valid),
blocked AS (
  SELECT p.panel_id, p.fecha, c.series FROM
    (SELECT panel_id, fecha FROM present GROUP BY panel_id, fecha HAVING count(*) = 17) p
    CROSS JOIN series_catalog c
  WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.panel_id = p.panel_id AND x.fecha = p.fecha AND x.position = c.position)
)
SELECT panel_id, series, count(*) AS blocked_dates, min(fecha) AS first_blocked, max(fecha) AS last_blocked
FROM blocked GROUP BY panel_id, series

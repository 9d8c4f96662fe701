-- Per panel and series: first and last valid dates, distinct dates and (date, value) pairs.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
)
SELECT panel_id, series, min(fecha) AS first_fecha, max(fecha) AS last_fecha,
       count(DISTINCT fecha) AS dates,
       (SELECT count(*) FROM (SELECT DISTINCT fecha, valor FROM valid i WHERE i.panel_id = v.panel_id AND i.series = v.series)) AS values
FROM valid v GROUP BY panel_id, series

-- Per panel and date, every pair of a distinct official and a distinct parallel dollar value;
-- a side without values gives null.
WITH v AS (
  SELECT DISTINCT panel_id, fecha, code, valor FROM observations
  WHERE code IN ('usd_of', 'usd') AND panel_id IS NOT NULL AND fecha IS NOT NULL
    AND valor IS NOT NULL AND NOT isnan(valor)
),
o AS (SELECT panel_id, fecha, valor FROM v WHERE code = 'usd_of'),
p AS (SELECT panel_id, fecha, valor FROM v WHERE code = 'usd')
SELECT coalesce(o.panel_id, p.panel_id) AS panel_id, coalesce(o.fecha, p.fecha) AS fecha,
       o.valor AS dolar_oficial, p.valor AS dolar_paralelo
FROM o FULL OUTER JOIN p ON o.panel_id = p.panel_id AND o.fecha = p.fecha

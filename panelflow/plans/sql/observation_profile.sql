-- Per landed code: rows, missing dates and values, NaN, distinct facts, repeats, panels.
SELECT code, count(*) AS rows,
       count(*) FILTER (WHERE fecha IS NULL) AS null_fecha,
       count(*) FILTER (WHERE valor IS NULL) AS null_valor,
       count(*) FILTER (WHERE isnan(valor)) AS nan_valor,
       (SELECT count(*) FROM (SELECT DISTINCT panel_id, fecha, valor FROM observations i WHERE i.code = o.code)) AS distinct_facts,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT panel_id, fecha, valor FROM observations i WHERE i.code = o.code)) AS repeated,
       count(DISTINCT panel_id) AS panels,
       code IN (SELECT code FROM series_catalog) AS in_catalog
FROM observations o GROUP BY code

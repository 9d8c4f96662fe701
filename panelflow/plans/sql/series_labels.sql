-- Known-code observations with their catalog position and column name.
SELECT o.obs_id, o.panel_id, c.position, c.series, o.fecha, o.valor
FROM observations o JOIN series_catalog c ON o.code = c.code

-- Complete panel rows of today's run, dated after each panel's mark.
WITH observations AS MATERIALIZED {{run_observations}},
marks AS (SELECT panel_id, max(fecha) AS mark FROM panel_target GROUP BY panel_id)
SELECT p.* FROM {{complete_panel}} p LEFT JOIN marks m USING (panel_id)
WHERE m.mark IS NULL OR p.fecha > m.mark

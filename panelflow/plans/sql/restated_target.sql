-- Stored rows of dates the observations don't complete, and all complete panel rows.
WITH panel AS {{complete_panel}}
SELECT * FROM panel_target t
WHERE NOT EXISTS (SELECT 1 FROM panel p WHERE p.panel_id = t.panel_id AND p.fecha = t.fecha)
UNION ALL SELECT * FROM panel

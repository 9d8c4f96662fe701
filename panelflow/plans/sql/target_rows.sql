-- The target's rows as they stand.
SELECT * FROM panel_target

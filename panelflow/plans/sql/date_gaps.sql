-- Gaps of more than 4 days between consecutive stored dates per panel.
WITH d AS (SELECT DISTINCT panel_id, fecha FROM panel_target WHERE panel_id IS NOT NULL AND fecha IS NOT NULL),
s AS (SELECT panel_id, lag(fecha) OVER (PARTITION BY panel_id ORDER BY fecha) AS gap_start, fecha AS gap_end FROM d)
SELECT panel_id, gap_start, gap_end, CAST(date_diff('day', gap_start, gap_end) - 1 AS INTEGER) AS missing_days
FROM s WHERE gap_start IS NOT NULL AND date_diff('day', gap_start, gap_end) > 4

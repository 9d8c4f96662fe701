-- Panels whose latest run (by started_at, then run_id) stopped or failed, with the mark.
WITH marks AS (
  SELECT panel_id, max(fecha) AS mark, count(*) AS target_rows
  FROM panel_target WHERE panel_id IS NOT NULL GROUP BY panel_id
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY panel_id ORDER BY started_at DESC, run_id DESC) AS rn FROM load_log
)
SELECT l.panel_id, l.run_id, l.run_date, l.state, l.started_at, l.note, m.mark
FROM latest l LEFT JOIN marks m ON l.panel_id = m.panel_id
WHERE l.rn = 1 AND l.state IN ('started', 'failed')

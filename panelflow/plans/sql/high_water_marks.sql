-- Each stored panel's greatest non-null date and its stored row count.
WITH marks AS (
  SELECT panel_id, max(fecha) AS mark, count(*) AS target_rows
  FROM panel_target WHERE panel_id IS NOT NULL GROUP BY panel_id
)
SELECT panel_id, mark, target_rows FROM marks

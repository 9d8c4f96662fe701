-- New values with their distance from the level before, against the jumps of stored levels.
WITH new_values AS MATERIALIZED (
  SELECT DISTINCT * FROM (
    UNPIVOT {{new_rows}} ON COLUMNS(* EXCLUDE (panel_id, fecha)) INTO NAME series VALUE valor)
),
levels AS (
  SELECT panel_id, series, fecha, max(valor) AS level, bool_or(old) AS old
  FROM (SELECT *, false AS old FROM new_values UNION ALL SELECT *, true FROM {{stored_cells}})
  GROUP BY ALL
),
steps AS (
  SELECT *, lag(level) OVER (PARTITION BY panel_id, series ORDER BY fecha) AS previous FROM levels
),
past AS (
  SELECT panel_id, series, abs(level - previous) / abs(previous) AS jump FROM steps
  WHERE old AND previous <> 0 AND isfinite(previous) AND isfinite(level)
),
jumps AS (
  SELECT n.*, s.previous,
         CASE WHEN s.previous <> 0 AND isfinite(s.previous) AND isfinite(n.valor)
              THEN abs(n.valor - s.previous) / abs(s.previous) END AS jump
  FROM new_values n JOIN steps s USING (panel_id, series, fecha)
)
SELECT j.panel_id, j.fecha, j.series, j.valor, j.previous, any_value(j.jump) AS jump,
       count(p.jump) AS history,
       CASE WHEN any_value(j.jump) IS NOT NULL THEN count(*) FILTER (WHERE p.jump > j.jump) END AS larger
FROM jumps j LEFT JOIN past p USING (panel_id, series)
GROUP BY j.panel_id, j.fecha, j.series, j.valor, j.previous

-- Per registered panel: mark, newest complete date, newest observed date, days behind.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
),
per_series AS (
  SELECT panel_id, fecha, position, count(DISTINCT valor) AS n FROM valid GROUP BY panel_id, fecha, position
),
per_date AS (
  SELECT panel_id, fecha, count(*) AS n_series, CAST(product(n) AS BIGINT) AS panel_rows,
         CAST(count(*) FILTER (WHERE n >= 2) AS INTEGER) AS conflicted_series
  FROM per_series GROUP BY panel_id, fecha
),
marks AS (
  SELECT panel_id, max(fecha) AS mark, count(*) AS target_rows
  FROM panel_target WHERE panel_id IS NOT NULL GROUP BY panel_id
),
agg AS (SELECT panel_id, max(fecha) FILTER (WHERE n_series = 18) AS last_complete, max(fecha) AS last_observed
        FROM per_date GROUP BY panel_id)
SELECT r.panel_id, m.mark, a.last_complete, a.last_observed,
       CAST(date_diff('day', m.mark, a.last_complete) AS INTEGER) AS days_behind
FROM panels r LEFT JOIN marks m ON r.panel_id = m.panel_id LEFT JOIN agg a ON r.panel_id = a.panel_id

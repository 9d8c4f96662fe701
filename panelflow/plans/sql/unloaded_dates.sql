-- Complete dates at or before the mark that the target lacks, with their panel row count.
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
)
SELECT d.panel_id, d.fecha, d.panel_rows FROM per_date d JOIN marks m ON d.panel_id = m.panel_id
WHERE d.n_series = 18 AND d.fecha <= m.mark
  AND NOT EXISTS (SELECT 1 FROM panel_target t WHERE t.panel_id = d.panel_id AND t.fecha = d.fecha)

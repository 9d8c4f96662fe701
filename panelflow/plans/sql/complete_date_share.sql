-- Per panel: observed dates, complete dates and their share.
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
)
SELECT panel_id, count(*) AS observed_dates, count(*) FILTER (WHERE n_series = 18) AS complete_dates,
       CAST(count(*) FILTER (WHERE n_series = 18) AS DOUBLE) / count(*) AS share
FROM per_date GROUP BY panel_id

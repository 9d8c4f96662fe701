-- Per panel and series: days from each date's midnight to its value's first arrival.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
),
first AS (
  SELECT panel_id, series, fecha,
         epoch_us(min(fetched_at)) - epoch_us(CAST(fecha AS TIMESTAMP)) AS lag_us
  FROM valid GROUP BY panel_id, series, fecha
)
SELECT panel_id, series, count(*) AS cells, min(lag_us) / 86400000000.0 AS min_lag_days,
       max(lag_us) / 86400000000.0 AS max_lag_days, avg(lag_us) / 86400000000.0 AS avg_lag_days
FROM first GROUP BY panel_id, series

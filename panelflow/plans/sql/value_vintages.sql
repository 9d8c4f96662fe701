-- Versions of each value in order of arrival; equal values in a row are one version.
WITH landings AS (
  SELECT o.panel_id, c.series, o.fecha, o.obs_id, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c USING (code)
  WHERE o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
),
marked AS (
  SELECT *, valor IS DISTINCT FROM lag(valor) OVER (
    PARTITION BY panel_id, series, fecha ORDER BY fetched_at, obs_id) AS new FROM landings
),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY panel_id, series, fecha ORDER BY fetched_at, obs_id
    ROWS UNBOUNDED PRECEDING)::BIGINT AS version FROM marked
)
SELECT panel_id, series, fecha, version, any_value(valor) AS valor, min(fetched_at) AS known_from,
       lead(min(fetched_at)) OVER (PARTITION BY panel_id, series, fecha ORDER BY version) AS known_to,
       count(*) AS landings
FROM numbered GROUP BY panel_id, series, fecha, version

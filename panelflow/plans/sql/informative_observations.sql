-- Landed observations that bring a value not known just before, and all without a value.
WITH rows AS (
  SELECT *, coalesce(fecha IS NOT NULL AND NOT isnan(valor), false) AS has_value FROM observations
)
SELECT obs_id, panel_id, code, fecha, valor, fetched_at FROM rows
QUALIFY NOT has_value OR valor IS DISTINCT FROM lag(valor) OVER (
  PARTITION BY has_value, panel_id, code, fecha ORDER BY fetched_at, obs_id)

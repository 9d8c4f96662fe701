-- Stored indicators by month, compared with the calendar month just before.
WITH cells AS (SELECT *, date_trunc('month', fecha)::DATE AS month FROM {{stored_cells}}),
months AS (
  SELECT panel_id, series, month, count(DISTINCT fecha) AS days, avg(valor) AS avg_valor,
         min(valor) AS min_valor, max(valor) AS max_valor,
         arg_max(valor, (fecha, valor)) AS close_valor
  FROM cells GROUP BY ALL
)
SELECT m.*, 100 * (m.close_valor - p.close_valor) / p.close_valor AS change_pct
FROM months m LEFT JOIN months p ON p.panel_id = m.panel_id AND p.series = m.series
  AND p.month = m.month - INTERVAL 1 MONTH AND p.close_valor <> 0

-- Each series at its latest value up to every date on which any series has one.
WITH latest AS (
  SELECT o.panel_id, o.fecha, c.series, arg_max(o.valor, (o.fetched_at, o.obs_id)) AS valor
  FROM observations o JOIN series_catalog c USING (code)
  WHERE o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor) GROUP BY ALL
),
dates AS (SELECT panel_id, fecha, count(*) AS fresh FROM latest GROUP BY ALL),
filled AS (
  SELECT d.panel_id, d.fecha, d.fresh, s.series, l.valor
  FROM dates d CROSS JOIN series_catalog s
  ASOF LEFT JOIN latest l ON l.panel_id = d.panel_id AND l.series = s.series AND l.fecha <= d.fecha
)
SELECT panel_id, fecha,
       max(valor) FILTER (WHERE series = 'dolar_oficial') AS dolar_oficial,
       max(valor) FILTER (WHERE series = 'dolar_paralelo') AS dolar_paralelo,
       max(valor) FILTER (WHERE series = 'brecha_dolar_oficial_paralelo') AS brecha_dolar_oficial_paralelo,
       max(valor) FILTER (WHERE series = 'base_monetaria') AS base_monetaria,
       max(valor) FILTER (WHERE series = 'reservas_internacionales') AS reservas_internacionales,
       max(valor) FILTER (WHERE series = 'base_monetaria_dividida_reservas') AS base_monetaria_dividida_reservas,
       max(valor) FILTER (WHERE series = 'circulacion_monetaria') AS circulacion_monetaria,
       max(valor) FILTER (WHERE series = 'depositos') AS depositos,
       max(valor) FILTER (WHERE series = 'cuentas_corrientes') AS cuentas_corrientes,
       max(valor) FILTER (WHERE series = 'tasa_adelantos_cuenta_corriente') AS tasa_adelantos_cuenta_corriente,
       max(valor) FILTER (WHERE series = 'cajas_ahorro') AS cajas_ahorro,
       max(valor) FILTER (WHERE series = 'plazos_fijos') AS plazos_fijos,
       max(valor) FILTER (WHERE series = 'tasa_depositos_30_dias') AS tasa_depositos_30_dias,
       max(valor) FILTER (WHERE series = 'prestamos') AS prestamos,
       max(valor) FILTER (WHERE series = 'tasa_prestamos_personales') AS tasa_prestamos_personales,
       max(valor) FILTER (WHERE series = 'porc_prestamos_vs_depositos') AS porc_prestamos_vs_depositos,
       max(valor) FILTER (WHERE series = 'merval') AS merval,
       max(valor) FILTER (WHERE series = 'merval_usd') AS merval_usd,
       count(valor) - any_value(fresh) AS carried
FROM filled GROUP BY panel_id, fecha

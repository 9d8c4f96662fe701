-- Complete panel rows, one per panel and date, each series at its latest fetched valid value
-- (ties by greater obs_id).
WITH ranked AS (
  SELECT o.panel_id, o.fecha, c.position, o.valor,
         row_number() OVER (PARTITION BY o.panel_id, o.fecha, c.position
                            ORDER BY o.fetched_at DESC, o.obs_id DESC) AS rn
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
)
SELECT panel_id, fecha,
       max(CASE WHEN position = 0 THEN valor END) AS dolar_oficial,
       max(CASE WHEN position = 1 THEN valor END) AS dolar_paralelo,
       max(CASE WHEN position = 2 THEN valor END) AS brecha_dolar_oficial_paralelo,
       max(CASE WHEN position = 3 THEN valor END) AS base_monetaria,
       max(CASE WHEN position = 4 THEN valor END) AS reservas_internacionales,
       max(CASE WHEN position = 5 THEN valor END) AS base_monetaria_dividida_reservas,
       max(CASE WHEN position = 6 THEN valor END) AS circulacion_monetaria,
       max(CASE WHEN position = 7 THEN valor END) AS depositos,
       max(CASE WHEN position = 8 THEN valor END) AS cuentas_corrientes,
       max(CASE WHEN position = 9 THEN valor END) AS tasa_adelantos_cuenta_corriente,
       max(CASE WHEN position = 10 THEN valor END) AS cajas_ahorro,
       max(CASE WHEN position = 11 THEN valor END) AS plazos_fijos,
       max(CASE WHEN position = 12 THEN valor END) AS tasa_depositos_30_dias,
       max(CASE WHEN position = 13 THEN valor END) AS prestamos,
       max(CASE WHEN position = 14 THEN valor END) AS tasa_prestamos_personales,
       max(CASE WHEN position = 15 THEN valor END) AS porc_prestamos_vs_depositos,
       max(CASE WHEN position = 16 THEN valor END) AS merval,
       max(CASE WHEN position = 17 THEN valor END) AS merval_usd
FROM ranked WHERE rn = 1
GROUP BY panel_id, fecha
HAVING count(*) = 18

-- The aligned panel before gaps are dropped: one group per panel and date with any
-- known-code observation; a series without valid values gives one null.
WITH keys AS (
  SELECT DISTINCT o.panel_id, o.fecha
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL
),
facts AS (
  SELECT DISTINCT o.panel_id, o.fecha, c.position, o.valor
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
)
SELECT k.panel_id, k.fecha,
       f0.valor AS dolar_oficial,
       f1.valor AS dolar_paralelo,
       f2.valor AS brecha_dolar_oficial_paralelo,
       f3.valor AS base_monetaria,
       f4.valor AS reservas_internacionales,
       f5.valor AS base_monetaria_dividida_reservas,
       f6.valor AS circulacion_monetaria,
       f7.valor AS depositos,
       f8.valor AS cuentas_corrientes,
       f9.valor AS tasa_adelantos_cuenta_corriente,
       f10.valor AS cajas_ahorro,
       f11.valor AS plazos_fijos,
       f12.valor AS tasa_depositos_30_dias,
       f13.valor AS prestamos,
       f14.valor AS tasa_prestamos_personales,
       f15.valor AS porc_prestamos_vs_depositos,
       f16.valor AS merval,
       f17.valor AS merval_usd
FROM keys k
LEFT JOIN facts f0 ON f0.panel_id = k.panel_id AND f0.fecha = k.fecha AND f0.position = 0
LEFT JOIN facts f1 ON f1.panel_id = k.panel_id AND f1.fecha = k.fecha AND f1.position = 1
LEFT JOIN facts f2 ON f2.panel_id = k.panel_id AND f2.fecha = k.fecha AND f2.position = 2
LEFT JOIN facts f3 ON f3.panel_id = k.panel_id AND f3.fecha = k.fecha AND f3.position = 3
LEFT JOIN facts f4 ON f4.panel_id = k.panel_id AND f4.fecha = k.fecha AND f4.position = 4
LEFT JOIN facts f5 ON f5.panel_id = k.panel_id AND f5.fecha = k.fecha AND f5.position = 5
LEFT JOIN facts f6 ON f6.panel_id = k.panel_id AND f6.fecha = k.fecha AND f6.position = 6
LEFT JOIN facts f7 ON f7.panel_id = k.panel_id AND f7.fecha = k.fecha AND f7.position = 7
LEFT JOIN facts f8 ON f8.panel_id = k.panel_id AND f8.fecha = k.fecha AND f8.position = 8
LEFT JOIN facts f9 ON f9.panel_id = k.panel_id AND f9.fecha = k.fecha AND f9.position = 9
LEFT JOIN facts f10 ON f10.panel_id = k.panel_id AND f10.fecha = k.fecha AND f10.position = 10
LEFT JOIN facts f11 ON f11.panel_id = k.panel_id AND f11.fecha = k.fecha AND f11.position = 11
LEFT JOIN facts f12 ON f12.panel_id = k.panel_id AND f12.fecha = k.fecha AND f12.position = 12
LEFT JOIN facts f13 ON f13.panel_id = k.panel_id AND f13.fecha = k.fecha AND f13.position = 13
LEFT JOIN facts f14 ON f14.panel_id = k.panel_id AND f14.fecha = k.fecha AND f14.position = 14
LEFT JOIN facts f15 ON f15.panel_id = k.panel_id AND f15.fecha = k.fecha AND f15.position = 15
LEFT JOIN facts f16 ON f16.panel_id = k.panel_id AND f16.fecha = k.fecha AND f16.position = 16
LEFT JOIN facts f17 ON f17.panel_id = k.panel_id AND f17.fecha = k.fecha AND f17.position = 17

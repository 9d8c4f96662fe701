-- Valid values at or before the mark on stored dates that no stored row holds.
WITH valid AS (
  SELECT o.panel_id, o.fecha, c.position, c.series, o.code, o.valor, o.fetched_at
  FROM observations o JOIN series_catalog c ON o.code = c.code
  WHERE o.panel_id IS NOT NULL AND o.fecha IS NOT NULL AND o.valor IS NOT NULL AND NOT isnan(o.valor)
),
marks AS (
  SELECT panel_id, max(fecha) AS mark, count(*) AS target_rows
  FROM panel_target WHERE panel_id IS NOT NULL GROUP BY panel_id
),
cells AS (
  SELECT panel_id, fecha, 0 AS position, dolar_oficial AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 1 AS position, dolar_paralelo AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 2 AS position, brecha_dolar_oficial_paralelo AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 3 AS position, base_monetaria AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 4 AS position, reservas_internacionales AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 5 AS position, base_monetaria_dividida_reservas AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 6 AS position, circulacion_monetaria AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 7 AS position, depositos AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 8 AS position, cuentas_corrientes AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 9 AS position, tasa_adelantos_cuenta_corriente AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 10 AS position, cajas_ahorro AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 11 AS position, plazos_fijos AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 12 AS position, tasa_depositos_30_dias AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 13 AS position, prestamos AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 14 AS position, tasa_prestamos_personales AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 15 AS position, porc_prestamos_vs_depositos AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 16 AS position, merval AS valor FROM panel_target
  UNION ALL SELECT panel_id, fecha, 17 AS position, merval_usd AS valor FROM panel_target
)
SELECT DISTINCT v.panel_id, v.fecha, v.series, v.valor
FROM valid v JOIN marks m ON v.panel_id = m.panel_id
WHERE v.fecha <= m.mark
  AND EXISTS (SELECT 1 FROM panel_target t WHERE t.panel_id = v.panel_id AND t.fecha = v.fecha)
  AND NOT EXISTS (SELECT 1 FROM cells c WHERE c.panel_id = v.panel_id AND c.fecha = v.fecha
                  AND c.position = v.position AND c.valor = v.valor)

-- Null and NaN cells per target column.
SELECT 'panel_id' AS column_name, count(*) FILTER (WHERE panel_id IS NULL) AS null_cells, CAST(0 AS BIGINT) AS nan_cells, count(*) AS rows FROM panel_target
UNION ALL
SELECT 'fecha', count(*) FILTER (WHERE fecha IS NULL), CAST(0 AS BIGINT), count(*) FROM panel_target
UNION ALL
SELECT 'dolar_oficial', count(*) FILTER (WHERE dolar_oficial IS NULL), count(*) FILTER (WHERE isnan(dolar_oficial)), count(*) FROM panel_target
UNION ALL
SELECT 'dolar_paralelo', count(*) FILTER (WHERE dolar_paralelo IS NULL), count(*) FILTER (WHERE isnan(dolar_paralelo)), count(*) FROM panel_target
UNION ALL
SELECT 'brecha_dolar_oficial_paralelo', count(*) FILTER (WHERE brecha_dolar_oficial_paralelo IS NULL), count(*) FILTER (WHERE isnan(brecha_dolar_oficial_paralelo)), count(*) FROM panel_target
UNION ALL
SELECT 'base_monetaria', count(*) FILTER (WHERE base_monetaria IS NULL), count(*) FILTER (WHERE isnan(base_monetaria)), count(*) FROM panel_target
UNION ALL
SELECT 'reservas_internacionales', count(*) FILTER (WHERE reservas_internacionales IS NULL), count(*) FILTER (WHERE isnan(reservas_internacionales)), count(*) FROM panel_target
UNION ALL
SELECT 'base_monetaria_dividida_reservas', count(*) FILTER (WHERE base_monetaria_dividida_reservas IS NULL), count(*) FILTER (WHERE isnan(base_monetaria_dividida_reservas)), count(*) FROM panel_target
UNION ALL
SELECT 'circulacion_monetaria', count(*) FILTER (WHERE circulacion_monetaria IS NULL), count(*) FILTER (WHERE isnan(circulacion_monetaria)), count(*) FROM panel_target
UNION ALL
SELECT 'depositos', count(*) FILTER (WHERE depositos IS NULL), count(*) FILTER (WHERE isnan(depositos)), count(*) FROM panel_target
UNION ALL
SELECT 'cuentas_corrientes', count(*) FILTER (WHERE cuentas_corrientes IS NULL), count(*) FILTER (WHERE isnan(cuentas_corrientes)), count(*) FROM panel_target
UNION ALL
SELECT 'tasa_adelantos_cuenta_corriente', count(*) FILTER (WHERE tasa_adelantos_cuenta_corriente IS NULL), count(*) FILTER (WHERE isnan(tasa_adelantos_cuenta_corriente)), count(*) FROM panel_target
UNION ALL
SELECT 'cajas_ahorro', count(*) FILTER (WHERE cajas_ahorro IS NULL), count(*) FILTER (WHERE isnan(cajas_ahorro)), count(*) FROM panel_target
UNION ALL
SELECT 'plazos_fijos', count(*) FILTER (WHERE plazos_fijos IS NULL), count(*) FILTER (WHERE isnan(plazos_fijos)), count(*) FROM panel_target
UNION ALL
SELECT 'tasa_depositos_30_dias', count(*) FILTER (WHERE tasa_depositos_30_dias IS NULL), count(*) FILTER (WHERE isnan(tasa_depositos_30_dias)), count(*) FROM panel_target
UNION ALL
SELECT 'prestamos', count(*) FILTER (WHERE prestamos IS NULL), count(*) FILTER (WHERE isnan(prestamos)), count(*) FROM panel_target
UNION ALL
SELECT 'tasa_prestamos_personales', count(*) FILTER (WHERE tasa_prestamos_personales IS NULL), count(*) FILTER (WHERE isnan(tasa_prestamos_personales)), count(*) FROM panel_target
UNION ALL
SELECT 'porc_prestamos_vs_depositos', count(*) FILTER (WHERE porc_prestamos_vs_depositos IS NULL), count(*) FILTER (WHERE isnan(porc_prestamos_vs_depositos)), count(*) FROM panel_target
UNION ALL
SELECT 'merval', count(*) FILTER (WHERE merval IS NULL), count(*) FILTER (WHERE isnan(merval)), count(*) FROM panel_target
UNION ALL
SELECT 'merval_usd', count(*) FILTER (WHERE merval_usd IS NULL), count(*) FILTER (WHERE isnan(merval_usd)), count(*) FROM panel_target

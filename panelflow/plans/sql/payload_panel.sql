-- Complete panel rows aligned from the records of valid payloads.
WITH p AS (SELECT DISTINCT * FROM api_payloads),
j AS (
  SELECT payload_id, panel_id, code, fetched_at, http_status, body,
         json_valid(body) AS is_json,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n_elems
  FROM p
),
elems AS (
  SELECT j.payload_id, e.i, json_extract(j.body, '$[' || (e.i - 1) || ']') AS elem
  FROM j, LATERAL (SELECT unnest(range(1, CAST(j.n_elems AS BIGINT) + 1)) AS i) e
  WHERE j.n_elems > 0
),
keyed AS (
  SELECT payload_id, i, elem, k.key, k.j
  FROM elems, LATERAL (SELECT unnest(CASE WHEN json_type(elem) = 'OBJECT' THEN json_keys(elem) ELSE [] END) AS key,
                              generate_subscripts(CASE WHEN json_type(elem) = 'OBJECT' THEN json_keys(elem) ELSE [] END, 1) AS j) k
),
field_order AS (
  SELECT payload_id, key, row_number() OVER (PARTITION BY payload_id ORDER BY min(i * 100000 + j)) AS rank_seen
  FROM keyed GROUP BY payload_id, key
),
fields AS (
  SELECT payload_id, count(*) AS n_fields,
         max(key) FILTER (WHERE rank_seen = 1) AS date_field,
         max(key) FILTER (WHERE rank_seen = 2) AS value_field
  FROM field_order GROUP BY payload_id
),
cells AS (
  SELECT e.payload_id, e.i, json_type(e.elem) AS elem_type,
         json_type(json_extract(e.elem, '$."' || f.date_field || '"')) AS d_type,
         json_extract_string(e.elem, '$."' || f.date_field || '"') AS d_text,
         json_type(json_extract(e.elem, '$."' || f.value_field || '"')) AS v_type,
         json_extract(e.elem, '$."' || f.value_field || '"') AS v_json
  FROM elems e LEFT JOIN fields f ON e.payload_id = f.payload_id
),
checks AS (
  SELECT payload_id,
         bool_or(elem_type IS DISTINCT FROM 'OBJECT') AS not_objects,
         bool_or(NOT (d_type IS NULL OR d_type = 'NULL' OR (d_type = 'VARCHAR' AND (d_text = '' OR
                 (regexp_full_match(d_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(d_text, '%Y-%m-%d') IS NOT NULL))))) AS bad_date,
         bool_or(NOT (v_type IS NULL OR v_type IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))) AS bad_value
  FROM cells GROUP BY payload_id
),
validated AS (
  SELECT j.*, f.date_field, f.value_field,
         CASE WHEN j.http_status IS NULL OR j.http_status <> 200 THEN 'http_status'
              WHEN NOT j.is_json THEN 'not_json'
              WHEN json_type(j.body) <> 'ARRAY' OR c.not_objects THEN 'not_array'
              WHEN j.n_elems = 0 THEN 'empty'
              WHEN coalesce(f.n_fields, 0) <> 2 THEN 'field_count'
              WHEN c.bad_date THEN 'bad_date'
              WHEN c.bad_value THEN 'bad_value' END AS reason
  FROM j LEFT JOIN fields f ON j.payload_id = f.payload_id LEFT JOIN checks c ON j.payload_id = c.payload_id
),
records AS (
  SELECT c.payload_id, CAST(c.i AS INTEGER) AS ordinal, g.panel_id, g.code, g.fetched_at,
         CASE WHEN c.d_type = 'VARCHAR' AND c.d_text <> '' THEN CAST(try_strptime(c.d_text, '%Y-%m-%d') AS DATE) END AS fecha,
         CASE WHEN c.v_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(c.v_json AS DOUBLE) END AS valor
  FROM cells c JOIN validated g ON c.payload_id = g.payload_id WHERE g.reason IS NULL
),
facts AS (
  SELECT DISTINCT r.panel_id, r.fecha, c.position, r.valor
  FROM records r JOIN series_catalog c ON r.code = c.code
  WHERE r.panel_id IS NOT NULL AND r.fecha IS NOT NULL AND r.valor IS NOT NULL AND NOT isnan(r.valor)
),
complete AS (
  SELECT panel_id, fecha FROM facts GROUP BY panel_id, fecha HAVING count(DISTINCT position) = 18
),
panel AS (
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
  FROM complete k
  JOIN facts f0 ON f0.panel_id = k.panel_id AND f0.fecha = k.fecha AND f0.position = 0
  JOIN facts f1 ON f1.panel_id = k.panel_id AND f1.fecha = k.fecha AND f1.position = 1
  JOIN facts f2 ON f2.panel_id = k.panel_id AND f2.fecha = k.fecha AND f2.position = 2
  JOIN facts f3 ON f3.panel_id = k.panel_id AND f3.fecha = k.fecha AND f3.position = 3
  JOIN facts f4 ON f4.panel_id = k.panel_id AND f4.fecha = k.fecha AND f4.position = 4
  JOIN facts f5 ON f5.panel_id = k.panel_id AND f5.fecha = k.fecha AND f5.position = 5
  JOIN facts f6 ON f6.panel_id = k.panel_id AND f6.fecha = k.fecha AND f6.position = 6
  JOIN facts f7 ON f7.panel_id = k.panel_id AND f7.fecha = k.fecha AND f7.position = 7
  JOIN facts f8 ON f8.panel_id = k.panel_id AND f8.fecha = k.fecha AND f8.position = 8
  JOIN facts f9 ON f9.panel_id = k.panel_id AND f9.fecha = k.fecha AND f9.position = 9
  JOIN facts f10 ON f10.panel_id = k.panel_id AND f10.fecha = k.fecha AND f10.position = 10
  JOIN facts f11 ON f11.panel_id = k.panel_id AND f11.fecha = k.fecha AND f11.position = 11
  JOIN facts f12 ON f12.panel_id = k.panel_id AND f12.fecha = k.fecha AND f12.position = 12
  JOIN facts f13 ON f13.panel_id = k.panel_id AND f13.fecha = k.fecha AND f13.position = 13
  JOIN facts f14 ON f14.panel_id = k.panel_id AND f14.fecha = k.fecha AND f14.position = 14
  JOIN facts f15 ON f15.panel_id = k.panel_id AND f15.fecha = k.fecha AND f15.position = 15
  JOIN facts f16 ON f16.panel_id = k.panel_id AND f16.fecha = k.fecha AND f16.position = 16
  JOIN facts f17 ON f17.panel_id = k.panel_id AND f17.fecha = k.fecha AND f17.position = 17
)
SELECT * FROM panel

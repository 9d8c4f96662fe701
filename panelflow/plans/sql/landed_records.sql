-- Every valid payload's records with the payload's fetch time, once per payload.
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
)
SELECT payload_id, ordinal, panel_id, code, fecha, valor, fetched_at FROM records

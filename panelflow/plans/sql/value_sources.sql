-- Stored values with the payloads that hold them.
WITH records AS MATERIALIZED (
  SELECT r.payload_id, r.panel_id, r.fecha, c.series, r.valor, p.fetched_at
  FROM {{payload_records}} r JOIN series_catalog c USING (code)
  JOIN (SELECT payload_id, any_value(fetched_at) AS fetched_at FROM api_payloads GROUP BY payload_id) p
    USING (payload_id)
)
SELECT s.panel_id, s.fecha, s.series, s.valor, count(DISTINCT r.payload_id) AS payloads,
       (min((r.fetched_at, r.payload_id)) FILTER (WHERE r.payload_id IS NOT NULL))[2] AS first_payload_id,
       min(r.fetched_at) AS first_fetched
FROM {{stored_cells}} s LEFT JOIN records r USING (panel_id, fecha, series, valor)
GROUP BY ALL

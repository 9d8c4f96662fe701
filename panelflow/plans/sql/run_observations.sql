-- Records of the panels whose last attempt has a valid response for every catalog code.
WITH last_attempt AS (
  SELECT panel_id, max(attempt) AS attempt FROM run_responses GROUP BY panel_id
),
api_payloads AS (
  SELECT response_id AS payload_id, panel_id, code, fetched_at, http_status, body
  FROM run_responses JOIN last_attempt USING (panel_id, attempt)
  WHERE code IN (SELECT code FROM series_catalog)
),
records AS {{payload_records}},
succeeded AS (
  SELECT panel_id FROM api_payloads
  GROUP BY panel_id
  HAVING count(DISTINCT code) = (SELECT count(*) FROM series_catalog)
     AND count(*) = count(*) FILTER (WHERE payload_id IN (SELECT payload_id FROM records))
)
SELECT * FROM records WHERE panel_id IN (SELECT panel_id FROM succeeded)

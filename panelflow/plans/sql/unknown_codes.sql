-- Codes in observations or payloads that the catalog does not know.
SELECT 'observations' AS source, code, count(*) AS rows, count(DISTINCT panel_id) AS panels,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM observations WHERE code NOT IN (SELECT code FROM series_catalog) GROUP BY code
UNION ALL
SELECT 'api_payloads' AS source, code, count(*) AS rows, count(DISTINCT panel_id) AS panels,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM api_payloads WHERE code NOT IN (SELECT code FROM series_catalog) GROUP BY code

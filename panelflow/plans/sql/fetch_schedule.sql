-- Five panels a day (100 requests, 18 a panel), never loaded ones first, then by oldest mark.
WITH placed AS (
  SELECT p.panel_id, m.mark,
         row_number() OVER (ORDER BY m.mark NULLS FIRST, p.panel_id) AS place
  FROM panels p LEFT JOIN (
    SELECT panel_id, max(fecha) AS mark FROM panel_target GROUP BY panel_id) m USING (panel_id)
)
SELECT *, (place - 1) // (100 // 18) + 1 AS day_no FROM placed

-- Payload ids landed more than once, and whether all copies are identical.
SELECT payload_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM api_payloads i WHERE i.payload_id = o.payload_id)) = 1 AS identical
FROM api_payloads o GROUP BY payload_id HAVING count(*) > 1

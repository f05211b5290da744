-- Registered clients.
SELECT md5(client_id) AS client_key, client_id, min(client_name) AS client_name
FROM name_ref
WHERE client_id IS NOT NULL
GROUP BY client_id

-- Booked ids and names that the register does not have.
SELECT t.client_id, t.client_name,
    CASE
        WHEN coalesce(t.client_id, '') = '' THEN 'missing_id'
        WHEN c.client_key IS NULL THEN 'unknown_client'
        WHEN coalesce(t.client_name, '') = '' THEN 'missing_name'
        WHEN r.client_id IS NULL THEN 'name_mismatch'
    END AS issue,
    c.client_name AS registered_name, c.client_key IS NULL AS null_client_key,
    count(*) AS transactions, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date, sum(abs(value_sar)) AS traded_volume_sar
FROM valued_trades t
LEFT JOIN dim_client c ON c.client_id = t.client_id
LEFT JOIN (SELECT DISTINCT * FROM name_ref) r
    ON r.client_id = t.client_id AND r.client_name = t.client_name
WHERE issue IS NOT NULL
GROUP BY ALL

-- What became of each batch's rows.
WITH judged AS (
    SELECT *, CASE
        WHEN quantity IS NULL OR price IS NULL THEN 'amount'
        WHEN transaction_date IS NULL THEN 'date'
        WHEN exchange_rate IS NULL THEN 'rate'
    END AS lacks
    FROM valued_trades
    LEFT JOIN dim_client USING (client_id)
)
SELECT batch_id, count(*) AS raw_rows, loads, count(DISTINCT transaction_id) AS distinct_ids,
    count(*) FILTER (lacks = 'amount') AS bad_amount_rows,
    count(*) FILTER (lacks = 'date') AS undated_rows,
    count(*) FILTER (lacks = 'rate') AS no_rate_rows,
    count(*) FILTER (lacks IS NULL) AS valued_rows,
    count(*) FILTER (client_key IS NULL) AS unknown_client_rows,
    sum(quantity) AS total_quantity, sum(value_sar) AS value_sar
FROM judged
JOIN (
    SELECT batch_id, count(DISTINCT (file_name, _loaded_at)) AS loads
    FROM ledger_transactions_raw
    GROUP BY batch_id
) USING (batch_id)
GROUP BY batch_id, loads

-- Pairs with at least a thousandth of all rows.
SELECT client_id, ticker, count(*) AS estimated_transactions,
    (sum(count(*)) OVER ())::BIGINT AS total_transactions
FROM ledger_transactions_raw
WHERE client_id IS NOT NULL AND ticker IS NOT NULL
GROUP BY client_id, ticker
QUALIFY 1000 * estimated_transactions >= total_transactions

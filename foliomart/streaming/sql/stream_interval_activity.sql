-- Distinct complete trades per 45-minute interval.
SELECT time_bucket(INTERVAL 45 MINUTE, transaction_ts) AS interval_start, ticker, currency_code,
    count(*) AS trades,
    sum(if(transaction_type = 'BUY', quantity, 0)) AS buy_quantity,
    sum(if(transaction_type = 'SELL', quantity, 0)) AS sell_quantity,
    weighted_avg(price::DOUBLE, quantity::DOUBLE) AS average_price
FROM (
    SELECT DISTINCT transaction_id, transaction_type, ticker, currency_code, quantity, price,
        transaction_ts
    FROM stg_ledger_transactions
)
WHERE COLUMNS(*) IS NOT NULL AND transaction_type IN ('BUY', 'SELL') AND quantity > 0 AND price > 0
GROUP BY ALL

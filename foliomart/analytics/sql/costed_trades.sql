-- Trades with positive amounts and a rate, numbered within their position.
SELECT client_id, ticker, transaction_type, quantity, signed_quantity,
    price::DOUBLE * exchange_rate AS unit_value,
    row_number() OVER (
        PARTITION BY client_id, ticker
        ORDER BY transaction_ts, transaction_id NULLS LAST, transaction_type, unit_value, quantity
    ) AS step
FROM position_trades
WHERE quantity > 0 AND price > 0 AND exchange_rate IS NOT NULL

-- Final open positions in assets with a positive current price.
SELECT client_id, ticker, net_quantity, net_quantity::DOUBLE * price_sar AS value_sar
FROM (
    SELECT client_id, ticker, arg_max(cumulative_quantity, transaction_date) AS net_quantity
    FROM running_positions
    GROUP BY ALL
)
JOIN latest_prices USING (ticker)
WHERE net_quantity <> 0 AND price_sar > 0

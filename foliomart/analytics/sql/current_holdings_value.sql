-- Net quantity and value per asset.
SELECT ticker, (SELECT max(full_date) FROM dim_date) AS valuation_date, net_quantity,
    full_date AS price_date, price_sar, net_quantity::DOUBLE * price_sar AS value_sar
FROM (
    SELECT ticker, sum(signed_quantity) AS net_quantity
    FROM valued_trades
    WHERE ticker IS NOT NULL AND transaction_date IS NOT NULL
    GROUP BY ticker
)
LEFT JOIN latest_prices USING (ticker)
WHERE net_quantity <> 0

-- Cumulative quantities at the latest closing prices, per date and sector.
WITH changes AS (
    SELECT ticker, transaction_date, sum(signed_quantity) AS change FROM valued_trades GROUP BY ALL
), held AS (
    SELECT ticker, full_date, sum(change) AS quantity
    FROM changes
    JOIN dim_date ON transaction_date <= full_date
    GROUP BY ALL
)
SELECT h.full_date, sector, sum(quantity::DOUBLE * price_sar) AS holdings_value_sar
FROM held h
JOIN dim_asset USING (ticker)
ASOF JOIN closing_prices c ON c.ticker = h.ticker AND h.full_date >= c.full_date
WHERE quantity <> 0
GROUP BY ALL
HAVING holdings_value_sar IS NOT NULL

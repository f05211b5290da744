-- The market page for equities from the equity feed in January and February 2024.
WITH kept AS (
    SELECT ticker, full_date, price_sar
    FROM market_quotes
    JOIN dim_asset USING (ticker)
    WHERE full_date BETWEEN '2024-01-01' AND '2024-02-29'
        AND source_name = 'EQUITY_API' AND asset_type = 'EQUITY'
), ends AS (
    SELECT ticker, nullif(arg_min(price_sar, full_date), 0) AS start_price,
        arg_max(price_sar, full_date) AS end_price,
        arg_max_null(price_sar, full_date) AS latest_price_sar
    FROM kept
    GROUP BY ticker
)
SELECT ticker, full_date, price_sar AS avg_price_sar, 100 * price_sar / start_price AS price_index,
    end_price / start_price - 1 AS price_change, latest_price_sar
FROM kept
JOIN ends USING (ticker)
WHERE price_sar IS NOT NULL

-- Pauses of more than three days in rate and price series.
WITH series(kind, symbol, last_date) AS (
    SELECT 'fx', currency_code, rate_date FROM fx_rates_to_sar
    UNION SELECT 'price', ticker, full_date FROM market_quotes WHERE price IS NOT NULL
)
SELECT *, lead(last_date) OVER days AS next_date,
    (coalesce(lead(last_date) OVER days, max(last_date) OVER ()) - last_date)::INT AS gap_days
FROM series
WINDOW days AS (PARTITION BY kind, symbol ORDER BY last_date)
QUALIFY gap_days > 3

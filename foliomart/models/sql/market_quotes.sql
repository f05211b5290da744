-- One price per ticker, date and source, with the dollar's latest rate to SAR.
WITH metals AS (
    SELECT unnest(['XAU', 'XAG', 'XPT', 'XPD']) AS ticker, api_timestamp, loaded_at,
        unnest([gold_usd, silver_usd, platinum_usd, palladium_usd])::VARCHAR::DOUBLE AS price
    FROM stg_precious_metals
    WHERE success AND api_timestamp IS NOT NULL
), quotes AS (
    SELECT ticker, trade_date AS full_date, 'EQUITY_API' AS source_name, close_price AS price,
        loaded_at
    FROM stg_equity_prices
    WHERE trade_date IS NOT NULL
    UNION ALL
    SELECT ticker, api_timestamp::DATE, 'Metal Market Data',
        last(price ORDER BY loaded_at, api_timestamp), max(loaded_at)
    FROM metals
    WHERE price IS NOT NULL
    GROUP BY ALL
)
SELECT q.*, r.rate_to_sar AS exchange_rate, r.rate_date AS fx_rate_date,
    price * r.rate_to_sar AS price_sar
FROM quotes q
ASOF LEFT JOIN (FROM fx_rates_to_sar WHERE currency_code = 'USD') r ON q.full_date >= r.rate_date

-- Each row with each test that it fails. Fresh dimensions leave no key unmatched.
WITH records(model, row_key, record) AS (
    SELECT 'stg_precious_metals', api_timestamp::VARCHAR, to_json(m) FROM stg_precious_metals m
    UNION ALL SELECT 'stg_equity_prices', concat(ticker, '|', trade_date), to_json(m)
        FROM stg_equity_prices m
    UNION ALL SELECT 'dim_currency', currency_key, to_json(m) FROM dim_currency m
    UNION ALL SELECT 'fact_holdings', holding_key, to_json(m) FROM fact_holdings m
    UNION ALL SELECT 'fact_market_prices', market_price_key, to_json(m) FROM fact_market_prices m
    UNION ALL SELECT 'fact_daily_portfolio_summary', concat(client_key, '|', date_key), to_json(m)
        FROM fact_daily_portfolio_summary m
), cells AS (
    SELECT model, coalesce(row_key, '') AS row_key, unnest(json_keys(record)) AS column_name,
        unnest(record ->> '$.*') AS bad_value
    FROM records
)
SELECT model, 'not_null' AS test, column_name, row_key, bad_value
FROM cells SEMI JOIN required_columns USING (model, column_name)
WHERE bad_value IS NULL
UNION ALL
SELECT model, 'accepted_values', column_name, row_key, bad_value
FROM cells SEMI JOIN dq_bad_values USING (model, column_name, bad_value)
UNION ALL
SELECT model, 'unique', column_name, row_key, bad_value
FROM cells SEMI JOIN dq_unique USING (model, column_name)
QUALIFY count(bad_value) OVER (PARTITION BY model, bad_value) > 1

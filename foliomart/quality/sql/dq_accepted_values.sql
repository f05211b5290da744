-- Values outside the accepted lists.
WITH cells(model, value) AS (
    SELECT 'stg_precious_metals', base_currency FROM stg_precious_metals
    UNION ALL SELECT 'dim_asset', asset_type FROM dim_asset
    UNION ALL SELECT 'dim_currency', currency_code FROM dim_currency
    UNION ALL SELECT 'dim_source', source_type FROM dim_source
    UNION ALL SELECT 'fact_holdings', transaction_type FROM fact_holdings
)
SELECT tests.model, column_name, count(DISTINCT value) AS failures, count(value) AS failing_rows,
    string_agg(DISTINCT value, '|' ORDER BY value) AS bad_values
FROM (VALUES
    ('stg_precious_metals', 'base_currency', ['USD']),
    ('dim_asset', 'asset_type', ['EQUITY', 'ETF', 'METAL']),
    ('dim_currency', 'currency_code', ['CHF', 'EUR', 'GBP', 'SAR', 'USD']),
    ('dim_source', 'source_type', ['External', 'Internal']),
    ('fact_holdings', 'transaction_type', ['BUY', 'SELL'])
) tests(model, column_name, accepted)
LEFT JOIN cells ON cells.model = tests.model AND NOT list_contains(accepted, value)
GROUP BY ALL

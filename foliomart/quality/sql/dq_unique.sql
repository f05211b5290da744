-- Repeated values of the columns that identify a row.
SELECT model, column_name, count(value) AS distinct_values, count(*) FILTER (n > 1) AS failures,
    coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS failing_rows
FROM (VALUES
    ('stg_precious_metals', 'api_timestamp'),
    ('stg_equity_prices', 'ticker,trade_date'),
    ('dim_asset', 'asset_key'),
    ('dim_client', 'client_key'),
    ('dim_currency', 'currency_key'),
    ('dim_date', 'date_key'),
    ('dim_source', 'source_key'),
    ('fact_holdings', 'holding_key'),
    ('fact_market_prices', 'market_price_key'),
    ('fact_daily_portfolio_summary', 'portfolio_summary_key')
) tests(model, column_name)
LEFT JOIN (
    SELECT *, count(*) AS n FROM tested_cells WHERE value IS NOT NULL GROUP BY ALL
) USING (model, column_name)
GROUP BY ALL

-- The columns that must be filled.
SELECT model, unnest(string_split(names, ' ')) AS column_name
FROM (VALUES
    ('stg_precious_metals', 'success base_currency api_timestamp file_name loaded_at'),
    ('stg_precious_metals', 'gold_usd silver_usd platinum_usd palladium_usd'),
    ('stg_equity_prices', 'ticker trade_date file_name loaded_at'),
    ('stg_equity_prices', 'open_price high_price low_price close_price volume'),
    ('dim_asset', 'asset_key'),
    ('dim_client', 'client_key'),
    ('dim_currency', 'currency_key'),
    ('dim_date', 'date_key'),
    ('dim_source', 'source_key'),
    ('fact_holdings', 'holding_key date_key asset_key client_key currency_key'),
    ('fact_market_prices', 'market_price_key date_key asset_key currency_key source_key'),
    ('fact_daily_portfolio_summary', 'portfolio_summary_key date_key client_key')
) tests(model, names)

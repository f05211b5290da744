-- What each model is built from.
SELECT model, unnest(string_split(parents, ' ')) AS parent
FROM (VALUES
    ('dim_asset', 'stg_ledger_transactions stg_equity_prices'),
    ('dim_currency', 'stg_ledger_transactions stg_exchange_rates'),
    ('dim_date', 'stg_ledger_transactions stg_exchange_rates'),
    ('dim_date', 'stg_precious_metals stg_equity_prices'),
    ('fact_holdings', 'dim_asset dim_client dim_currency dim_date'),
    ('fact_market_prices', 'dim_asset dim_currency dim_date dim_source'),
    ('fact_daily_portfolio_summary', 'fact_holdings fact_market_prices')
) lineage(model, parents)

-- The rows of each dimension and fact, and the SAR amount that each fact adds up to.
SELECT 'fact_holdings' AS model, count(*) AS row_count, sum(value_sar) AS total_sar
FROM fact_holdings
UNION ALL SELECT 'fact_market_prices', count(*), sum(price_sar) FROM fact_market_prices
UNION ALL SELECT 'fact_daily_portfolio_summary', count(*), sum(portfolio_value_sar)
    FROM fact_daily_portfolio_summary
UNION ALL SELECT 'dim_asset', count(*), NULL FROM dim_asset
UNION ALL SELECT 'dim_client', count(*), NULL FROM dim_client
UNION ALL SELECT 'dim_currency', count(*), NULL FROM dim_currency
UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
UNION ALL SELECT 'dim_source', count(*), NULL FROM dim_source

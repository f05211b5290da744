-- The size of each of the report's data sets.
SELECT 'overview' AS page, 'overview_kpis' AS dataset, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'overview', 'portfolio_value_trend', count(*) FROM portfolio_value_trend
UNION ALL SELECT 'overview', 'pnl_trend', count(*) FROM pnl_trend
UNION ALL SELECT 'overview', 'value_by_client', count(*) FROM value_by_client
UNION ALL SELECT 'allocation', 'trading_kpis', count(*) FROM trading_kpis
UNION ALL SELECT 'allocation', 'allocation_by_asset_type', count(*) FROM allocation_by_asset_type
UNION ALL SELECT 'allocation', 'currency_flows', count(*) FROM currency_flows
UNION ALL SELECT 'allocation', 'fx_exposure', count(*) FROM fx_exposure
UNION ALL SELECT 'allocation', 'net_invested_by_sector', count(*) FROM net_invested_by_sector
UNION ALL SELECT 'allocation', 'holdings_table', count(*) FROM holdings_table
UNION ALL SELECT 'market', 'price_change_by_ticker', count(*) FROM price_change_by_ticker
UNION ALL SELECT 'market', 'price_index_trend', count(*) FROM price_index_trend
UNION ALL SELECT 'market', 'price_table', count(*) FROM price_table

-- One row per value in a tested column. Client and date stand in for the summary's hashed key.
WITH records AS (
    SELECT 'stg_precious_metals' AS model, to_json(m) AS record FROM stg_precious_metals m
    UNION ALL SELECT 'stg_equity_prices', to_json(m) FROM (
        SELECT * EXCLUDE (source), [ticker, trade_date::VARCHAR] AS "ticker,trade_date"
        FROM stg_equity_prices) m
    UNION ALL SELECT 'dim_asset', to_json(m) FROM (SELECT asset_key, asset_type FROM dim_asset) m
    UNION ALL SELECT 'dim_client', to_json(m) FROM (SELECT client_key FROM dim_client) m
    UNION ALL SELECT 'dim_currency', to_json(m) FROM dim_currency m
    UNION ALL SELECT 'dim_date', to_json(m) FROM (SELECT date_key FROM dim_date) m
    UNION ALL SELECT 'dim_source', to_json(m) FROM (
        SELECT source_key, source_type FROM dim_source) m
    UNION ALL SELECT 'fact_holdings', to_json(m) FROM (
        SELECT COLUMNS('_key$'), transaction_type FROM fact_holdings) m
    UNION ALL SELECT 'fact_market_prices', to_json(m) FROM (
        SELECT COLUMNS('_key$') FROM fact_market_prices) m
    UNION ALL SELECT 'fact_daily_portfolio_summary', to_json(m) FROM (
        SELECT client_key, date_key, concat(client_key, '/', date_key) AS portfolio_summary_key
        FROM fact_daily_portfolio_summary) m
)
SELECT model, unnest(json_keys(record)) AS column_name, unnest(record ->> '$.*') AS value
FROM records

-- Fact keys that the dimensions lack: as built from everything, and from loads before March 2024.
WITH sightings(column_name, value, loaded_at) AS (
    SELECT unnest(['asset_key', 'currency_key', 'date_key']),
        unnest([md5(ticker), md5(currency_code), strftime(transaction_date, '%Y%m%d')]), _loaded_at
    FROM stg_ledger_transactions
    UNION ALL
    SELECT unnest(['asset_key', 'date_key']),
        unnest([md5(ticker), strftime(trade_date, '%Y%m%d')]), loaded_at
    FROM ranked_equity_bars
    UNION ALL
    SELECT unnest(['currency_key', 'date_key']),
        unnest([md5(target_currency), strftime(rate_date, '%Y%m%d')]), loaded_at
    FROM quoted_exchange_rates
    UNION ALL
    SELECT 'date_key',
        strftime(make_timestamp(try_cast(doc ->> 'timestamp' AS BIGINT) * 1000000), '%Y%m%d'),
        loaded_at
    FROM feed_documents
    WHERE feed = 'metals'
    UNION ALL SELECT 'asset_key', md5(unnest(['XAU', 'XAG', 'XPT', 'XPD'])), '-infinity'::TIMESTAMP
    UNION ALL SELECT 'client_key', client_key, '-infinity'::TIMESTAMP FROM dim_client
    UNION ALL SELECT 'source_key', source_key, '-infinity'::TIMESTAMP FROM dim_source
)
SELECT model, column_name, 'dim_' || column_name[:-5] AS dimension, count(value) AS checked_rows,
    count(value) FILTER (first_seen IS NULL) AS failures,
    count(value) FILTER (first_seen IS NULL OR first_seen >= '2024-03-01') AS stale_failures
FROM required_columns
LEFT JOIN tested_cells USING (model, column_name)
LEFT JOIN (
    SELECT column_name, value, min(loaded_at) AS first_seen FROM sightings GROUP BY ALL
) USING (column_name, value)
WHERE prefix(model, 'fact_')
    AND column_name IN ('date_key', 'asset_key', 'client_key', 'currency_key', 'source_key')
GROUP BY ALL

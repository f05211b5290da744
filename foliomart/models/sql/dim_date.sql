-- Days seen anywhere.
SELECT strftime(seen, '%Y%m%d')::INT AS date_key, seen AS full_date,
    year(seen)::INT AS year, month(seen)::INT AS month, day(seen)::INT AS day
FROM (
    SELECT transaction_date AS seen FROM stg_ledger_transactions
    UNION SELECT rate_date FROM stg_exchange_rates
    UNION SELECT api_timestamp::DATE FROM stg_precious_metals
    UNION SELECT trade_date FROM stg_equity_prices
)
WHERE seen IS NOT NULL

-- Transactions times the same day's USD-based rate, or times 1.
SELECT md5(transaction_id) AS holding_key, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    md5(ticker) AS asset_key, client_key, md5(currency_code) AS currency_key, transaction_type,
    quantity, price, coalesce(r.rate, 1) AS exchange_rate, fees,
    quantity::DOUBLE * price::DOUBLE AS transaction_value,
    transaction_value * exchange_rate AS value_sar
FROM stg_ledger_transactions
LEFT JOIN dim_client USING (client_id)
LEFT JOIN (
    SELECT target_currency AS currency_code, rate_date AS transaction_date,
        exchange_rate::DOUBLE AS rate
    FROM stg_exchange_rates
    WHERE base_currency = 'USD'
) r USING (currency_code, transaction_date)

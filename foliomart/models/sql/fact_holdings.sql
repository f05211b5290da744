-- Valued transactions with dimension keys.
SELECT md5(transaction_id) AS holding_key, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    md5(ticker) AS asset_key, client_key, md5(currency_code) AS currency_key, transaction_type,
    quantity, signed_quantity, price, exchange_rate, fx_rate_date, fees, transaction_value,
    value_sar
FROM valued_trades
LEFT JOIN dim_client USING (client_id)

-- Daily prices with dimension keys.
SELECT md5(concat_ws('-', asset_key, date_key, source_key)) AS market_price_key, *
FROM (
    SELECT md5(ticker) AS asset_key, strftime(full_date, '%Y%m%d')::INT AS date_key,
        md5('USD') AS currency_key, md5(source_name) AS source_key, price, exchange_rate,
        fx_rate_date, price_sar, loaded_at
    FROM market_quotes
)

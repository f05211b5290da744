-- Valued transactions with their attributes and their part in each trading measure.
SELECT ticker, asset_name, asset_type, sector, currency_code, transaction_date, client_key, fees,
    abs(value_sar) AS volume,
    if(transaction_type = 'BUY', volume, NULL) AS bought,
    if(transaction_type = 'SELL', volume, NULL) AS sold,
    coalesce(bought, -sold) AS invested,
    CASE transaction_type WHEN 'BUY' THEN value_sar WHEN 'SELL' THEN -value_sar END AS exposure
FROM valued_trades
LEFT JOIN dim_asset USING (ticker)
LEFT JOIN dim_client USING (client_id)

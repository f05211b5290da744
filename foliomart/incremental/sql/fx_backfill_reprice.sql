-- Transactions whose rate is not the one that the early responses gave them.
SELECT md5(transaction_id) AS holding_key, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
    md5(t.currency_code) AS currency_key,
    rate_date AS old_fx_rate_date, fx_rate_date AS new_fx_rate_date,
    rate_to_sar AS old_exchange_rate, exchange_rate AS new_exchange_rate,
    transaction_value * rate_to_sar AS old_value_sar, value_sar AS new_value_sar
FROM valued_trades t
ASOF LEFT JOIN fx_rates_to_sar{fx_rates_raw: early_fx_rates} early
    ON t.currency_code = early.currency_code AND transaction_date >= rate_date
WHERE rate_date IS DISTINCT FROM fx_rate_date OR abs(exchange_rate / rate_to_sar - 1) > 1e-9

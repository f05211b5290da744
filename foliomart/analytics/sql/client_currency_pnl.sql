-- Profit per client and currency by cause.
SELECT client_id, currency_code, count(*) AS trades, sum(cost * exchange_rate) AS exposure_sar,
    sum(worth) AS market_value_sar, market_value_sar - exposure_sar AS pnl_sar,
    sum(cost * (current_rate - exchange_rate)) AS fx_effect_sar,
    pnl_sar - fx_effect_sar AS price_effect_sar
FROM marked_trades
JOIN (
    SELECT currency_code, arg_max(rate_to_sar, rate_date) AS current_rate
    FROM fx_rates_to_sar
    GROUP BY currency_code
) USING (currency_code)
GROUP BY client_id, currency_code

-- Values and flows per client and month.
WITH closing AS (
    SELECT client_id, date_trunc('month', full_date)::DATE AS month,
        arg_max(market_value_sar, full_date) AS closing_value_sar
    FROM daily_mark_to_market
    GROUP BY ALL
)
SELECT c.client_id, month,
    lag(closing_value_sar, 1, 0) OVER (PARTITION BY c.client_id ORDER BY month)
        AS opening_value_sar,
    coalesce(sum(value_sar) FILTER (transaction_type = 'BUY'), 0) AS bought_sar,
    coalesce(sum(value_sar) FILTER (transaction_type = 'SELL'), 0) AS sold_sar,
    coalesce(sum(fees::DOUBLE * exchange_rate), 0) AS fees_sar, closing_value_sar,
    count(ticker) AS trades, count(ticker) - count(value_sar) AS unvalued_trades
FROM closing c
LEFT JOIN position_trades t
    ON t.client_id = c.client_id AND date_trunc('month', transaction_date) = month
GROUP BY c.client_id, month, closing_value_sar

-- Each client's trading day. The hashed summary key is not stated here.
WITH totals AS (
    SELECT client_key, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
        sum(value_sar) AS cost, sum(quantity::DOUBLE * coalesce(price_sar, 0)) AS worth,
        sum(fees) AS total_fees
    FROM priced_trades
    LEFT JOIN dim_client USING (client_id)
    GROUP BY ALL
)
SELECT client_key, date_key, round(cost, 4) AS total_investment,
    round(worth, 4) AS portfolio_value_sar, total_fees,
    round(coalesce(worth / nullif(lag(worth) OVER days, 0) - 1, 0), 6) AS daily_return,
    round(worth - cost, 4) AS pnl_sar, round(worth, 4) AS currency_exposure_sar
FROM totals
WINDOW days AS (PARTITION BY client_key ORDER BY date_key NULLS LAST)

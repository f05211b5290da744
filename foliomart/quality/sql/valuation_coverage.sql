-- Age of the rates and prices behind each currency's trades of a day.
SELECT currency_code, transaction_date, count(*) AS transactions,
    max(transaction_date - fx_rate_date)::INT AS rate_age_days,
    count(*) - count(price_sar) AS unpriced,
    (max(transaction_date - price_date) FILTER (price_sar IS NOT NULL))::INT AS max_price_age_days
FROM priced_trades
WHERE transaction_date IS NOT NULL
GROUP BY ALL

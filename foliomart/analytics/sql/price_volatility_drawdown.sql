-- Rolling statistics of positive prices.
SELECT *,
    if(count(price_sar) OVER recent = 20, avg(price_sar) OVER recent, NULL) AS moving_average,
    if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent, NULL)
        AS volatility,
    1 - price_sar / max(price_sar) OVER (PARTITION BY ticker ORDER BY full_date) AS drawdown
FROM (
    SELECT *,
        price_sar / lag(price_sar) OVER (PARTITION BY ticker ORDER BY full_date) - 1 AS daily_return
    FROM closing_prices
    WHERE price_sar > 0
)
WINDOW recent AS (PARTITION BY ticker ORDER BY full_date ROWS 19 PRECEDING)

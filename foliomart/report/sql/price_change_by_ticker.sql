-- Change from the first to the last priced date.
SELECT ticker, min(full_date) AS first_date, max(full_date) AS last_date,
    arg_max(price_sar, full_date) / arg_min(price_sar, full_date) - 1 AS price_change,
    if(price_change < 0, '#A4262C', '#2b6136') AS change_color
FROM closing_prices
WHERE price_sar IS NOT NULL
GROUP BY ticker
HAVING arg_min(price_sar, full_date) <> 0

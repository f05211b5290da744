-- Each ticker's newest closing price, null or not.
SELECT * FROM closing_prices QUALIFY full_date = max(full_date) OVER (PARTITION BY ticker)

-- Daily prices rebased to 100.
SELECT ticker, full_date, price_sar AS avg_price_sar,
    100 * price_sar / nullif(first(price_sar) OVER (PARTITION BY ticker ORDER BY full_date), 0)
        AS price_index
FROM closing_prices
WHERE price_sar IS NOT NULL

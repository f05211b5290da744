-- The returns that exist.
SELECT ticker, full_date, daily_return AS r
FROM price_volatility_drawdown
WHERE daily_return IS NOT NULL

-- The latest bar per ticker and date.
SELECT * EXCLUDE (recency), 'alpha_vantage_live' AS source
FROM ranked_equity_bars
WHERE recency = 1

-- Closes on which the pulls disagree.
SELECT ticker, trade_date, count(DISTINCT [close_price]) AS versions,
    last(close_price ORDER BY recency) AS first_close, min(loaded_at) AS first_loaded_at,
    first(close_price ORDER BY recency) AS final_close, max(loaded_at) AS final_loaded_at,
    (final_close - first_close) / nullif(first_close, 0) AS relative_change
FROM ranked_equity_bars
WHERE trade_date IS NOT NULL
GROUP BY ticker, trade_date
HAVING versions > 1

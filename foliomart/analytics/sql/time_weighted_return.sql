-- Compounded overnight returns of long, priced holdings.
WITH nights AS (
    SELECT *, lag(quantity) OVER days AS held, lag(price_sar) OVER days AS old_price
    FROM daily_holdings
    WINDOW days AS (PARTITION BY client_id, ticker ORDER BY day)
), indexed AS (
    SELECT client_id, day,
        product(sum(held * price_sar) / sum(held * old_price))
            OVER (PARTITION BY client_id ORDER BY day) AS level
    FROM nights
    WHERE held > 0 AND old_price > 0 AND price_sar > 0
    GROUP BY client_id, day
)
SELECT client_id, count(*) AS measured_days, arg_max(level, day) - 1 AS total_return,
    max(1 - level / greatest(peak, 1)) AS max_drawdown
FROM (SELECT *, max(level) OVER (PARTITION BY client_id ORDER BY day) AS peak FROM indexed)
GROUP BY client_id

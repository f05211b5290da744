-- The log-log fee line of each portfolio.
WITH fitted AS (
    SELECT *, regr_intercept(y, x) OVER own AS intercept, regr_slope(y, x) OVER own AS slope
    FROM (
        SELECT portfolio_id, ln(value_sar) AS x, ln(fees::DOUBLE * exchange_rate) AS y
        FROM valued_trades
        WHERE transaction_type IN ('BUY', 'SELL') AND portfolio_id IS NOT NULL
            AND fees > 0 AND value_sar > 0
    )
    WINDOW own AS (PARTITION BY portfolio_id)
)
SELECT portfolio_id, count(*) AS trades, intercept, slope,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse,
    count(*) FILTER (abs(y - intercept - slope * x) > ln(3)) AS outliers
FROM fitted
GROUP BY ALL
HAVING trades >= 30 AND min(x) < max(x)

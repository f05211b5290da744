-- The worst twentieth of each client's losses over all past days.
WITH replayed AS (
    SELECT *, unnest((SELECT list(DISTINCT full_date) FROM daily_returns)) AS full_date
    FROM valued_holdings
), losses AS (
    SELECT client_id, sum(value_sar) AS worth, -sum(value_sar * coalesce(r, 0)) AS loss
    FROM replayed
    LEFT JOIN daily_returns USING (ticker, full_date)
    GROUP BY client_id, full_date
), tails AS (
    SELECT client_id, count(*) AS scenarios, max(worth) AS market_value_sar,
        list(loss ORDER BY loss DESC)[:ceil(count(*) / 20)::BIGINT] AS worst
    FROM losses
    GROUP BY client_id
)
SELECT * EXCLUDE (worst), worst[-1] AS var_95_sar, list_avg(worst) AS expected_shortfall_sar
FROM tails

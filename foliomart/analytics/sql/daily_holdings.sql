-- Every position on every day since its first trade, with that day's closing price.
WITH days AS (
    SELECT client_id, ticker, unnest(generate_series(
        min(transaction_date), (SELECT max(full_date) FROM dim_date), INTERVAL 1 DAY))::DATE AS day
    FROM running_positions
    GROUP BY client_id, ticker
)
SELECT d.client_id, d.ticker, day, cumulative_quantity::DOUBLE AS quantity, price_sar
FROM days d
ASOF JOIN running_positions r
    ON r.client_id = d.client_id AND r.ticker = d.ticker AND day >= transaction_date
ASOF LEFT JOIN closing_prices c ON c.ticker = d.ticker AND day >= full_date

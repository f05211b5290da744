-- The overview cards.
WITH last_day AS (
    SELECT max(full_date) AS as_of_date, sum(portfolio_value_sar) AS portfolio_value_sar,
        sum(total_investment) AS total_investment_sar,
        sum(currency_exposure_sar) AS currency_exposure_sar
    FROM described_client_days
    WHERE date_key = (SELECT max(date_key) FROM described_client_days)
), cards AS (
    SELECT *, list_sum([portfolio_value_sar, -total_investment_sar]) AS pnl_sar,
        pnl_sar / nullif(total_investment_sar, 0) AS return_ratio,
        (SELECT avg(daily_return) FROM described_client_days) AS avg_daily_return
    FROM last_day
)
SELECT *,
    CASE portfolio_value_sar < 0 WHEN true THEN '#A4262C' WHEN false THEN '#2b6136' END
        AS value_color,
    CASE pnl_sar < 0 WHEN true THEN '#A4262C' WHEN false THEN '#2b6136' END
        AS pnl_color,
    CASE return_ratio < 0 WHEN true THEN '#A4262C' WHEN false THEN '#2b6136' END
        AS return_color,
    CASE avg_daily_return < 0 WHEN true THEN '#A4262C' WHEN false THEN '#2b6136' END
        AS avg_return_color
FROM cards

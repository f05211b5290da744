-- All measures by month and sector. The portfolio's have no sector and repeat across them.
WITH trading AS (
    SELECT last_day(transaction_date) AS period, sector, sum(bought) AS buy_value_sar,
        sum(sold) AS sell_value_sar, sum(invested) AS net_invested_sar,
        sum(volume) AS traded_volume_sar, count(*) AS transactions, sum(fees) AS transaction_fees,
        sum(exposure) AS exposure_sar
    FROM described_trades
    GROUP BY ALL
), sector_days AS (
    SELECT sector, full_date, avg(price_sar) AS mean, count(price_sar) AS quotes,
        arg_min(mean, full_date) OVER (PARTITION BY sector) AS start
    FROM market_quotes
    JOIN dim_asset USING (ticker)
    GROUP BY sector, full_date
), market AS (
    SELECT last_day(full_date) AS period, sector, weighted_avg(mean, quotes) AS avg_price_sar,
        arg_max_null(mean, full_date) AS latest_price_sar,
        arg_max(mean, full_date) / nullif(arg_min(mean, full_date), 0) - 1 AS price_change,
        100 * avg_price_sar / nullif(max(start), 0) AS price_index
    FROM sector_days
    GROUP BY period, sector
), quantities AS (
    SELECT ticker, day, sum(signed_quantity) AS quantity
    FROM valued_trades
    JOIN (SELECT max(full_date) AS day FROM dim_date GROUP BY year, month)
        ON transaction_date <= day
    GROUP BY ALL
), held AS (
    SELECT last_day(day) AS period, sector, sum(quantity::DOUBLE * price_sar) AS holdings_value_sar
    FROM quantities q
    JOIN dim_asset USING (ticker)
    ASOF LEFT JOIN closing_prices c ON c.ticker = q.ticker AND day >= full_date
    WHERE quantity <> 0
    GROUP BY ALL
), portfolio AS (
    SELECT last_day(full_date) AS period,
        sum(portfolio_value_sar) FILTER (is_last) AS portfolio_value_sar,
        sum(total_investment) FILTER (is_last) AS total_investment_sar,
        sum(list_sum([portfolio_value_sar, -total_investment])) FILTER (is_last) AS pnl_sar,
        pnl_sar / nullif(total_investment_sar, 0) AS return_ratio,
        avg(daily_return) AS avg_daily_return
    FROM (
        SELECT * EXCLUDE (pnl_sar),
            full_date = max(full_date) OVER (PARTITION BY last_day(full_date)) AS is_last
        FROM described_client_days
    )
    GROUP BY period
), cells AS (
    SELECT period, sector, max(COLUMNS(* EXCLUDE (period, sector))),
        MAP {true: '#A4262C', false: '#2b6136'} AS color
    FROM (FROM trading UNION ALL BY NAME FROM market UNION ALL BY NAME FROM held)
    GROUP BY period, sector
)
SELECT year(c.period)::INT AS year, month(c.period)::INT AS month, sector,
    portfolio_value_sar, total_investment_sar, portfolio_value_sar AS currency_exposure_sar,
    pnl_sar, return_ratio, avg_daily_return,
    color[portfolio_value_sar < 0] AS value_color, color[pnl_sar < 0] AS pnl_color,
    color[return_ratio < 0] AS return_color, color[avg_daily_return < 0] AS avg_return_color,
    buy_value_sar, sell_value_sar, net_invested_sar, traded_volume_sar, transactions,
    transaction_fees, color[net_invested_sar < 0] AS net_color,
    exposure_sar, color[exposure_sar < 0] AS exposure_color,
    exposure_sar / nullif(exposure_sar, 0) AS exposure_share, holdings_value_sar,
    avg_price_sar, latest_price_sar, price_change, color[price_change < 0] AS change_color,
    price_index
FROM cells c
LEFT JOIN portfolio p ON p.period IS NOT DISTINCT FROM c.period
WHERE coalesce(avg_daily_return, transactions, holdings_value_sar, avg_price_sar) IS NOT NULL

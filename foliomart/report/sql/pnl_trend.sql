-- Profit per date.
SELECT full_date, coalesce(portfolio_value_sar, 0) - coalesce(total_investment_sar, 0) AS pnl_sar,
    if(pnl_sar < 0, '#A4262C', '#2b6136') AS pnl_color
FROM portfolio_value_trend

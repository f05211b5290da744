-- The merge ends where a full rebuild does.
SELECT * FROM fact_daily_portfolio_summary

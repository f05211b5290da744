-- The daily summary with dates and client names.
SELECT s.*, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS full_date, client_name
FROM fact_daily_portfolio_summary s
LEFT JOIN dim_client USING (client_key)

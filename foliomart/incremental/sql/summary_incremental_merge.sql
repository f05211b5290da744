-- The full summary, marking the days of which no row was loaded before March 2024.
SELECT s.*, NOT EXISTS (
    FROM stg_ledger_transactions
    LEFT JOIN dim_client c USING (client_id)
    WHERE _loaded_at < '2024-03-01'
        AND c.client_key IS NOT DISTINCT FROM s.client_key
        AND strftime(transaction_date, '%Y%m%d')::INT IS NOT DISTINCT FROM s.date_key
) AS is_new
FROM fact_daily_portfolio_summary s

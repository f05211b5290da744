-- The client-days whose number of transactions changes with the mended register.
WITH counts AS (
    SELECT client_key, date_key, count(*) FILTER (is_old) AS old_transactions,
        count(*) FILTER (NOT is_old) AS new_transactions
    FROM (
        SELECT *, true AS is_old FROM fact_holdings
        UNION ALL SELECT *, false FROM fact_holdings{name_ref: mended_register}
    )
    GROUP BY ALL
)
SELECT c.client_key, c.date_key,
    CASE 0 WHEN old_transactions THEN 'insert' WHEN new_transactions THEN 'delete' ELSE 'update' END
        AS action,
    old_transactions, new_transactions, total_investment, portfolio_value_sar, total_fees,
    daily_return, pnl_sar
FROM counts c
LEFT JOIN fact_daily_portfolio_summary{name_ref: mended_register} s
    ON s.client_key IS NOT DISTINCT FROM c.client_key AND s.date_key IS NOT DISTINCT FROM c.date_key
WHERE old_transactions <> new_transactions

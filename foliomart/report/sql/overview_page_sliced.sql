-- The overview page for two client names in January and February 2024.
WITH kept AS (
    FROM described_client_days
    WHERE full_date BETWEEN '2024-01-01' AND '2024-02-29'
        AND client_name IN ('Zorvanth Omnibus Nominees', 'Telmiqa Voskaru')
), placed AS (
    SELECT 'cards' AS visual, 'all' AS label, * FROM kept
    UNION ALL SELECT 'trend', full_date::VARCHAR, * FROM kept
    UNION ALL SELECT 'client', client_name, * FROM kept
    UNION ALL BY NAME SELECT 'cards' AS visual, 'all' AS label
), totals AS (
    SELECT visual, label, max(full_date) AS as_of_date,
        sum(portfolio_value_sar) FILTER (is_last) AS portfolio_value_sar,
        sum(total_investment) FILTER (is_last) AS total_investment_sar,
        avg(daily_return) AS avg_daily_return
    FROM (
        SELECT *, full_date = max(full_date) OVER (PARTITION BY visual, label) AS is_last
        FROM placed
    )
    GROUP BY visual, label
)
SELECT * EXCLUDE (avg_daily_return),
    list_sum([portfolio_value_sar, -total_investment_sar]) AS pnl_sar,
    pnl_sar / nullif(total_investment_sar, 0) AS return_ratio, avg_daily_return
FROM totals

-- Value per client name on that name's last date.
SELECT client_name, full_date AS as_of_date, sum(portfolio_value_sar) AS portfolio_value_sar
FROM (FROM described_client_days QUALIFY full_date = max(full_date) OVER (PARTITION BY client_name))
WHERE portfolio_value_sar IS NOT NULL
GROUP BY ALL

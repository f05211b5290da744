-- Value and investment per date.
SELECT full_date, sum(portfolio_value_sar) AS portfolio_value_sar,
    sum(total_investment) AS total_investment_sar
FROM described_client_days
WHERE full_date IS NOT NULL AND coalesce(portfolio_value_sar, total_investment) IS NOT NULL
GROUP BY full_date

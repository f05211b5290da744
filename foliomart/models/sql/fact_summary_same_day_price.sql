-- Each client's trading day at prices of the very same date.
SELECT md5(client_key || '_' || date_key) AS portfolio_summary_key, client_key, date_key,
    sum(quantity::DOUBLE * coalesce(price_sar, 0)) AS portfolio_value_sar, sum(fees) AS total_fees
FROM fact_holdings
LEFT JOIN fact_market_prices USING (asset_key, date_key)
GROUP BY client_key, date_key

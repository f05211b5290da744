-- Trading totals with every subtotal.
SELECT grouping(month, sector, currency_code)::INT AS level, month, sector, currency_code,
    sum(bought) AS buy_value_sar, sum(sold) AS sell_value_sar, sum(invested) AS net_invested_sar,
    sum(volume) AS traded_volume_sar, nullif(count(*), 0) AS transactions,
    sum(fees) AS transaction_fees, count(DISTINCT client_key) AS active_clients
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month FROM described_trades)
GROUP BY CUBE (month, sector, currency_code)

-- Totals per client, date and ticker.
SELECT client_id, transaction_date, ticker, count(*) AS transactions,
    sum(quantity) AS total_quantity, sum(signed_quantity) AS net_quantity,
    sum(value_sar) AS total_investment, sum(fees) AS total_fees
FROM valued_trades
GROUP BY ALL

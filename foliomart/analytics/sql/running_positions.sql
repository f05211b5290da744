-- Daily change and balance of each position.
SELECT client_id, ticker, transaction_date, sum(signed_quantity) AS net_quantity,
    sum(net_quantity) OVER (PARTITION BY client_id, ticker ORDER BY transaction_date)
        AS cumulative_quantity
FROM position_trades
GROUP BY client_id, ticker, transaction_date

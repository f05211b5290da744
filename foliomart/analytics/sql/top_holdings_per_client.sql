-- Each client's five largest long positions.
SELECT client_id,
    (row_number() OVER (PARTITION BY client_id ORDER BY value_sar DESC, ticker))::INT
        AS holding_rank,
    ticker, net_quantity, value_sar,
    value_sar / sum(value_sar) OVER (PARTITION BY client_id) AS weight
FROM valued_holdings
WHERE net_quantity > 0
QUALIFY holding_rank <= 5

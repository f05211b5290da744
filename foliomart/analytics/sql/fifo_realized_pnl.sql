-- Sales matched to purchases by the overlap of their places in the two queues.
WITH queued AS (
    SELECT *,
        sum(quantity) OVER (PARTITION BY client_id, ticker, transaction_type ORDER BY step) AS stop,
        stop - quantity AS start
    FROM costed_trades
), matches AS (
    SELECT b.client_id, b.ticker, least(b.stop, s.stop) - greatest(b.start, s.start) AS units,
        b.unit_value AS paid, s.unit_value AS received
    FROM (FROM queued WHERE transaction_type = 'BUY') b
    JOIN (FROM queued WHERE transaction_type = 'SELL') s
        ON s.client_id = b.client_id AND s.ticker = b.ticker
        AND s.start < b.stop AND b.start < s.stop
)
SELECT client_id, ticker, coalesce(sum(units), 0) AS matched_quantity,
    coalesce(sum(units::DOUBLE * received), 0) AS proceeds_sar,
    coalesce(sum(units::DOUBLE * paid), 0) AS cost_sar,
    proceeds_sar - cost_sar AS realized_pnl_sar, open_quantity,
    net_paid + realized_pnl_sar AS open_cost_sar
FROM (
    SELECT client_id, ticker, sum(signed_quantity) AS open_quantity,
        sum(signed_quantity::DOUBLE * unit_value) AS net_paid
    FROM costed_trades
    GROUP BY ALL
)
LEFT JOIN matches USING (client_id, ticker)
GROUP BY client_id, ticker, open_quantity, net_paid

-- The moving average, carried one trade at a time.
WITH RECURSIVE carried(client_id, ticker, step, held, average) AS (
    SELECT client_id, ticker, step, signed_quantity, unit_value FROM costed_trades WHERE step = 1
    UNION ALL
    SELECT t.client_id, t.ticker, t.step, held + signed_quantity, CASE
        WHEN held + signed_quantity = 0 THEN NULL
        WHEN sign(held) = sign(signed_quantity) THEN
            (abs(held)::DOUBLE * average + quantity::DOUBLE * unit_value)
                / (abs(held) + quantity)::DOUBLE
        WHEN quantity < abs(held) THEN average
        ELSE unit_value
    END
    FROM carried c
    JOIN costed_trades t
        ON t.client_id = c.client_id AND t.ticker = c.ticker AND t.step = c.step + 1
)
SELECT client_id, ticker, step AS trades, held AS open_quantity, average AS average_cost_sar
FROM carried
QUALIFY step = max(step) OVER (PARTITION BY client_id, ticker)

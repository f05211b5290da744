-- Valued trades in assets with a current price: what they cost and what they are worth.
SELECT t.*, signed_quantity::DOUBLE * price::DOUBLE AS cost,
    signed_quantity::DOUBLE * price_sar AS worth
FROM position_trades t
JOIN latest_prices USING (ticker)
WHERE value_sar IS NOT NULL AND price_sar IS NOT NULL

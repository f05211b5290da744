-- The stream ends where the batch model does.
SELECT * FROM fact_holdings

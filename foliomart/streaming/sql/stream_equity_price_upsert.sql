-- The stream ends where the batch model does.
SELECT * EXCLUDE (source) FROM stg_equity_prices

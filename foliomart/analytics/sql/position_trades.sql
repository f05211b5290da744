-- Valued purchases and sales that name a client, a ticker, a date and a quantity.
SELECT * FROM valued_trades
WHERE COLUMNS(['client_id', 'ticker', 'transaction_date', 'signed_quantity']) IS NOT NULL

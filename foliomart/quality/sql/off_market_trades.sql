-- Dollar trades outside the day's range.
SELECT transaction_id, client_id, t.ticker, transaction_date, price, low_price, high_price,
    price::DOUBLE / if(price::DOUBLE < low_price, low_price, high_price) - 1 AS deviation
FROM stg_ledger_transactions t
JOIN stg_equity_prices b ON b.ticker = t.ticker AND b.trade_date = t.transaction_date
WHERE currency_code = 'USD' AND transaction_type IN ('BUY', 'SELL')
    AND low_price > 0 AND high_price >= low_price
    AND price::DOUBLE NOT BETWEEN low_price AND high_price

-- The highest-ranking row of each transaction id.
SELECT transaction_id, client_id, portfolio_id, ticker, transaction_type, quantity, price, fees,
    currency_code, transaction_ts, batch_id, _loaded_at, count(*) OVER id AS copies,
    count(DISTINCT [quantity, price, fees]) OVER id > 1 AS amended
FROM stg_ledger_transactions
WHERE transaction_id <> ''
WINDOW id AS (PARTITION BY transaction_id)
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY _loaded_at DESC, batch_id DESC, transaction_ts DESC, quantity DESC, price DESC,
        fees DESC, transaction_type DESC, ticker DESC, currency_code DESC, client_id DESC,
        portfolio_id DESC) = 1

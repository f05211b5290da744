-- Typed ledger rows.
WITH screened AS (
    SELECT * EXCLUDE (quantity, price, fee_amount, transaction_ts),
        regexp_extract(
            COLUMNS(['quantity', 'price', 'fee_amount']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1),
        try_cast(regexp_extract(
            transaction_ts,
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$', 1)
            AS TIMESTAMP) AS transaction_ts
    FROM ledger_transactions_raw
)
SELECT transaction_id, client_id, client_name, portfolio_id, ticker, transaction_type,
    try_cast(quantity AS DECIMAL(38, 4)) AS quantity,
    try_cast(price AS DECIMAL(38, 4)) AS price,
    try_cast(fee_amount AS DECIMAL(38, 4)) AS fees,
    currency AS currency_code, transaction_ts, transaction_ts::DATE AS transaction_date,
    batch_id, _loaded_at
FROM screened

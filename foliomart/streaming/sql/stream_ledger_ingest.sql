-- Well-formed lines, typed.
WITH typed AS (
    SELECT * EXCLUDE (quantity, price, fee_amount, transaction_ts),
        try_cast(regexp_extract(
            COLUMNS(['quantity', 'price', 'fee_amount']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 4)),
        try_cast(regexp_extract(
            transaction_ts,
            '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)?$', 1)
            AS TIMESTAMP) AS transaction_ts
    FROM ledger_line_fields
    WHERE NOT malformed
)
SELECT file_name, modified_at, line_no, transaction_id, client_id, client_name, portfolio_id,
    ticker, transaction_type, quantity, price, fee_amount AS fees, currency AS currency_code,
    transaction_ts, transaction_ts::DATE AS transaction_date, batch_id
FROM typed

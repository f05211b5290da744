-- Failing ledger lines and their first fault.
WITH screened AS (
    SELECT * EXCLUDE (quantity, price, fee_amount, total),
        try_cast(regexp_extract(
            COLUMNS(['quantity', 'price', 'fee_amount', 'total']),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DECIMAL(38, 4))
    FROM ledger_line_fields
), judged AS (
    SELECT file_name, modified_at, line_no, CASE
        WHEN malformed THEN 'malformed'
        WHEN filled_fields < 13 THEN 'missing_field'
        WHEN NOT EXISTS (FROM name_ref n WHERE n.client_id = l.client_id) THEN 'unknown_client'
        WHEN NOT EXISTS (
            FROM name_ref n WHERE n.client_id = l.client_id AND n.client_name = l.client_name
        ) THEN 'name_mismatch'
        WHEN NOT regexp_full_match(portfolio_id, 'P00[1-9]|P010') THEN 'unknown_portfolio'
        WHEN i.ticker IS NULL THEN 'unknown_ticker'
        WHEN i.currency <> l.currency THEN 'currency_mismatch'
        WHEN transaction_type NOT IN ('BUY', 'SELL') THEN 'unknown_type'
        WHEN (quantity > 0 AND price > 0 AND fee_amount > 0) IS NOT TRUE THEN 'bad_amount'
        WHEN total IS DISTINCT FROM round(
            fee_amount + if(transaction_type = 'BUY', quantity, -quantity) * price, 2
        ) THEN 'total_mismatch'
    END AS reason
    FROM screened l
    LEFT JOIN instrument_ref i ON i.ticker = l.ticker
)
SELECT * FROM judged WHERE reason IS NOT NULL

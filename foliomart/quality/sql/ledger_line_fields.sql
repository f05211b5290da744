-- Landed data lines split into their fields; an empty field is null.
WITH pieces AS (
    SELECT *, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS piece
    FROM ledger_csv_lines
    WHERE line_no > 1
), unquoted AS (
    SELECT *, [nullif(if(p[1] = '"', replace(p[2:-2], '""', '"'), p), '') FOR p IN piece] AS f
    FROM pieces
)
SELECT file_name, modified_at, line_no,
    len(piece) <> 13 OR array_to_string(piece, ',') <> csv_line AS malformed,
    list_count(f) AS filled_fields,
    f[1] AS transaction_id, f[2] AS client_id, f[3] AS client_name, f[4] AS portfolio_id,
    f[5] AS ticker, f[6] AS transaction_type, f[7] AS quantity, f[8] AS price, f[9] AS currency,
    f[10] AS fee_amount, f[11] AS transaction_date, f[12] AS transaction_ts, f[13] AS total,
    string_split(string_split(file_name, '/')[-1], '.')[1] AS batch_id
FROM unquoted

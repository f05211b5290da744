-- The verdict on each version of a ledger file.
SELECT * REPLACE (if(data_rows <> expected_rows, 'row_count', reason) AS reason),
    data_rows = expected_rows AND bad_rows = 0 AS passed
FROM (
    SELECT file_name, modified_at, count(*) FILTER (line_no > 1) AS data_rows,
        max(expected_rows) AS expected_rows, count(g.reason) AS bad_rows,
        min(g.line_no) AS first_bad_line, arg_min(g.reason, g.line_no) AS reason
    FROM ledger_csv_lines
    LEFT JOIN ledger_row_gate g USING (file_name, modified_at, line_no)
    GROUP BY file_name, modified_at
)

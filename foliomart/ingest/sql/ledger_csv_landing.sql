-- The lines of each path's newest passing version.
SELECT * EXCLUDE (modified_at, line_no, malformed, filled_fields, batch_id)
FROM ledger_line_fields
SEMI JOIN (
    SELECT file_name, max(modified_at) AS modified_at
    FROM ledger_file_gate
    WHERE passed
    GROUP BY ALL
) USING (file_name, modified_at)

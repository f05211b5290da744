-- The values outside the accepted lists, one by one.
SELECT model, column_name, value AS bad_value, count(*) AS failing_rows
FROM tested_cells
JOIN dq_accepted_values USING (model, column_name)
WHERE contains('|' || bad_values || '|', '|' || value || '|')
GROUP BY ALL

-- Null counts of the columns that must be filled.
SELECT model, column_name, count(cell.model) AS checked_rows,
    count(cell.model) - count(value) AS failures
FROM required_columns
LEFT JOIN tested_cells cell USING (model, column_name)
GROUP BY ALL

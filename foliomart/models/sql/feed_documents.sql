-- The responses of all three feeds; doc is null unless the text is a JSON object.
SELECT *, CASE WHEN json_valid(raw) THEN CASE WHEN json_type(raw) = 'OBJECT' THEN raw END END AS doc
FROM (
    SELECT 'fx' AS feed, raw, file_name, loaded_at FROM fx_rates_raw
    UNION ALL SELECT 'metals', raw, file_name, loaded_at FROM metal_prices_raw
    UNION ALL SELECT 'equity', raw, file_name, loaded_at FROM equity_prices_raw
)

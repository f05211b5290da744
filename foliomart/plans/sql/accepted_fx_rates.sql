-- The exchange-rate responses that pass their gate, rebased to the dollar.
SELECT
    json_object(
        'success', raw -> 'success', 'date', raw -> 'date', 'timestamp', raw -> 'timestamp',
        'base', 'USD',
        'rates', map_from_entries([
            (rate.key, (rate.value::DOUBLE / (raw ->> '$.rates.USD')::DOUBLE)::DECIMAL(38, 6))
            FOR rate IN map_entries(json_transform(raw -> 'rates', '"MAP(VARCHAR, JSON)"'))
            IF json_type(rate.value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ])
    )::VARCHAR AS raw,
    file_name, loaded_at
FROM checked_quote_responses
WHERE passed AND feed = 'fx'

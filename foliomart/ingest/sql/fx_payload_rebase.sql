-- The numeric rates of accepted responses, divided by the dollar's.
SELECT file_name, loaded_at, raw ->> 'date' AS quote_date, raw ->> 'base' AS original_base,
    member.key AS currency_code,
    (try_cast(member.value::VARCHAR AS DOUBLE) / (raw ->> '$.rates.USD')::DOUBLE)::DECIMAL(38, 6)
        AS usd_rate
FROM (
    SELECT *, unnest(map_entries(json_transform(raw -> 'rates', '"MAP(VARCHAR, JSON)"'))) AS member
    FROM checked_quote_responses
    WHERE feed = 'fx' AND passed
)
WHERE usd_rate IS NOT NULL

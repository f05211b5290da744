-- Exchange-rate and metals responses with their verdicts.
WITH opened AS (
    SELECT *,
        CASE
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN coalesce((doc -> 'success')::VARCHAR, 'null')
                IN ('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}') THEN 'not_success'
        END AS failure,
        [
            symbol FOR symbol IN coalesce(json_keys(doc, '$.rates'), [])
            IF try_cast(json_extract(doc, '/rates/' || symbol)::VARCHAR AS DOUBLE) > 0
        ] AS usable,
        if(feed = 'fx', ['USD', 'SAR', 'GBP', 'CHF'], ['XAU', 'XAG', 'XPT', 'XPD']) AS required
    FROM feed_documents
    WHERE feed <> 'equity'
), listed AS (
    SELECT *,
        CASE WHEN failure IS NULL THEN nullif(array_to_string(
            [s FOR s IN required IF NOT list_contains(usable, s)], ','), '')
        END AS invalid_symbols,
        CASE WHEN failure IS NULL THEN nullif(array_to_string(
            ['USD' || s FOR s IN required IF NOT list_contains(usable, 'USD' || s)], ','), '')
        END AS unusable_quotes
    FROM opened
)
SELECT feed, raw, file_name, loaded_at,
    coalesce(failure, if(invalid_symbols IS NULL, NULL, 'invalid_rate')) AS reason,
    invalid_symbols, unusable_quotes, reason IS NULL AS passed
FROM listed

-- The latest response per quote time, failed or not.
SELECT
    CASE
        WHEN lower(doc ->> 'success') IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
        WHEN lower(doc ->> 'success') IN ('false', 'f', 'no', 'n', 'off', '0') THEN false
    END AS success,
    doc ->> 'base' AS base_currency,
    make_timestamp(try_cast(doc ->> 'timestamp' AS BIGINT) * 1000000) AS api_timestamp,
    try_cast(doc ->> '$.rates.USDXAU' AS DECIMAL(38, 12)) AS gold_usd,
    try_cast(doc ->> '$.rates.USDXAG' AS DECIMAL(38, 12)) AS silver_usd,
    try_cast(doc ->> '$.rates.USDXPT' AS DECIMAL(38, 12)) AS platinum_usd,
    try_cast(doc ->> '$.rates.USDXPD' AS DECIMAL(38, 12)) AS palladium_usd,
    file_name, loaded_at
FROM feed_documents
WHERE feed = 'metals' AND doc IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY api_timestamp ORDER BY loaded_at DESC, file_name DESC, raw DESC) = 1

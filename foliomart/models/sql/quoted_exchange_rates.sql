-- Every rate of every successful, dated response.
WITH members AS (
    SELECT *, unnest(map_entries(
        json_transform(doc -> 'rates', '"MAP(VARCHAR, VARCHAR)"'))) AS member
    FROM feed_documents
    WHERE feed = 'fx' AND lower(doc ->> 'success') IN ('true', 't', 'yes', 'y', 'on', '1')
)
SELECT try_cast(regexp_extract(doc ->> 'date', '^\d{4}-\d\d-\d\d$') AS DATE) AS rate_date,
    make_timestamp(try_cast(doc ->> 'timestamp' AS BIGINT) * 1000000) AS rate_timestamp,
    doc ->> 'base' AS base_currency,
    member.key AS target_currency,
    try_cast(member.value AS DECIMAL(38, 6)) AS exchange_rate,
    file_name, loaded_at
FROM members
WHERE rate_date IS NOT NULL

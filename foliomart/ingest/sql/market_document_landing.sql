-- The newest response of each path.
SELECT feed, file_name,
    try_cast(regexp_extract(file_name, '(^|/)(\d{4}-\d\d-\d\d)(\.[^/]*)?$', 2) AS DATE)
        AS logical_date,
    loaded_at, strlen(raw) AS size_bytes, md5(raw) AS content_md5
FROM feed_documents
WHERE raw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, file_name ORDER BY loaded_at DESC, raw DESC) = 1

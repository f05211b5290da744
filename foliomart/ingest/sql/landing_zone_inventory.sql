-- Every landed path, described by its newest version.
WITH versions(feed, file_name, modified_at, size_bytes) AS (
    SELECT 'ledger', file_name, modified_at, sum(strlen(csv_line) + 1)::BIGINT
    FROM ledger_csv_lines
    GROUP BY ALL
    UNION ALL
    SELECT feed, file_name, loaded_at, coalesce(max(strlen(raw)), 0)
    FROM feed_documents
    GROUP BY ALL
)
SELECT feed, file_name, count(*) OVER path AS versions, modified_at, size_bytes,
    feed = 'ledger' AND NOT EXISTS (
        FROM ledger_transactions_raw r
        WHERE r.file_name = v.file_name AND r._loaded_at >= v.modified_at
    ) AS pending
FROM versions v
WINDOW path AS (PARTITION BY feed, file_name)
QUALIFY modified_at = max(modified_at) OVER path

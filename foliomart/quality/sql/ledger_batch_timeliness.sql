-- The delivery record of every 45-minute interval.
WITH stamped AS (
    SELECT try_strptime(batch_id, '%Y%m%dT%H%M%S') AS interval_start, file_name, _loaded_at
    FROM ledger_transactions_raw
    WHERE regexp_full_match(batch_id, '\d{8}T\d{6}') AND epoch(interval_start) % 2700 = 0
), schedule AS (
    SELECT unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 45 MINUTE))
        AS interval_start
    FROM stamped
)
SELECT interval_start, count(file_name) AS raw_rows, count(DISTINCT file_name) AS files,
    count(DISTINCT file_name || '@' || _loaded_at) - files AS reloads,
    min(_loaded_at) AS first_loaded_at,
    CASE
        WHEN raw_rows = 0 THEN 'missing'
        WHEN first_loaded_at > interval_start + INTERVAL 90 MINUTE THEN 'late'
        ELSE 'on_time'
    END AS status
FROM schedule
LEFT JOIN stamped USING (interval_start)
GROUP BY interval_start

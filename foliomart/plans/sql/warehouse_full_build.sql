-- Rows and test results of the twelve models.
WITH counts(model, row_count) AS (
    SELECT DISTINCT model, checked_rows FROM dq_not_null
    UNION ALL SELECT 'stg_ledger_transactions', count(*) FROM stg_ledger_transactions
    UNION ALL SELECT 'stg_exchange_rates', count(*) FROM stg_exchange_rates
)
SELECT model, if(prefix(model, 'stg_'), 'staging', 'analytics') AS layer, row_count,
    count(test) AS tests_run, count(*) FILTER (failures > 0) AS tests_failed
FROM counts
LEFT JOIN data_test_report USING (model)
GROUP BY ALL

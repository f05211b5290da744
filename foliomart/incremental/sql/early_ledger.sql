-- The ledger rows loaded before March 2024.
SELECT * FROM ledger_transactions_raw WHERE _loaded_at < '2024-03-01'

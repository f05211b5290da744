-- The register with every client of the ledger.
SELECT * FROM name_ref
UNION ALL
SELECT DISTINCT client_id, NULL FROM ledger_transactions_raw WHERE client_id <> ''

-- Traded and quoted currency codes.
SELECT md5(code) AS currency_key, code AS currency_code
FROM (
    SELECT currency AS code FROM ledger_transactions_raw
    UNION SELECT target_currency FROM stg_exchange_rates
)
WHERE code IS NOT NULL

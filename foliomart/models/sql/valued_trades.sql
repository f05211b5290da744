-- Ledger rows with the latest rate to SAR on or before their date.
SELECT t.*,
    CASE transaction_type WHEN 'BUY' THEN quantity WHEN 'SELL' THEN -quantity END
        AS signed_quantity,
    r.rate_to_sar AS exchange_rate,
    r.rate_date AS fx_rate_date,
    quantity::DOUBLE * price::DOUBLE AS transaction_value,
    transaction_value * r.rate_to_sar AS value_sar
FROM stg_ledger_transactions t
ASOF LEFT JOIN fx_rates_to_sar r
    ON t.currency_code = r.currency_code AND t.transaction_date >= r.rate_date

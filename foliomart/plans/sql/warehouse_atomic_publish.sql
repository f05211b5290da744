-- The state of the early loads until the rebuild is published, then that of all.
SELECT unnest(['interrupted', 'held']) AS phase, * FROM control_totals{
    ledger_transactions_raw: early_ledger,
    fx_rates_raw: early_fx_rates,
    metal_prices_raw: early_metal_prices,
    equity_prices_raw: early_equity_prices
}
UNION ALL
SELECT 'published', * FROM control_totals

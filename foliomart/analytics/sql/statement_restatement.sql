-- The statements up to February 2024 as issued, with the late trades, and with all loads.
SELECT client_id, month, i.closing_value_sar AS issued_value_sar,
    b.closing_value_sar AS rebooked_value_sar, r.closing_value_sar AS restated_value_sar,
    r.trades - coalesce(i.trades, 0) AS late_trades,
    i.trades IS NULL OR r.trades <> i.trades OR r.unvalued_trades <> i.unvalued_trades OR greatest(
        abs(r.opening_value_sar - i.opening_value_sar), abs(r.bought_sar - i.bought_sar),
        abs(r.sold_sar - i.sold_sar), abs(r.fees_sar - i.fees_sar),
        abs(r.closing_value_sar - i.closing_value_sar)
    ) > 0.01 AS reissue
FROM monthly_client_statement r
LEFT JOIN monthly_client_statement{
    fx_rates_raw: early_fx_rates,
    metal_prices_raw: early_metal_prices,
    equity_prices_raw: early_equity_prices
} b USING (client_id, month)
LEFT JOIN monthly_client_statement{
    ledger_transactions_raw: early_ledger,
    fx_rates_raw: early_fx_rates,
    metal_prices_raw: early_metal_prices,
    equity_prices_raw: early_equity_prices
} i USING (client_id, month)
WHERE month < '2024-03-01'

-- The difference between the price facts of the early responses and of all.
SELECT market_price_key, asset_key, date_key, source_key,
    CASE
        WHEN old.loaded_at IS NULL THEN 'insert'
        WHEN new.loaded_at IS NULL THEN 'delete'
        WHEN old.price IS DISTINCT FROM new.price OR old.loaded_at <> new.loaded_at
            OR old.fx_rate_date IS DISTINCT FROM new.fx_rate_date
            OR abs(new.exchange_rate / old.exchange_rate - 1) > 1e-9 THEN 'update'
    END AS action,
    old.price AS old_price, new.price AS new_price,
    old.price_sar AS old_price_sar, new.price_sar AS new_price_sar
FROM fact_market_prices{
    fx_rates_raw: early_fx_rates,
    metal_prices_raw: early_metal_prices,
    equity_prices_raw: early_equity_prices
} old
FULL JOIN fact_market_prices new USING (market_price_key, asset_key, date_key, source_key)
WHERE action IS NOT NULL

-- Every listed or known asset with its trades and its last price.
SELECT ticker,
    CASE
        WHEN currency IS NULL THEN 'unlisted'
        WHEN last_day IS NOT NULL THEN 'quoted'
        WHEN watchlist IS NOT NULL OR ticker IN ('XAU', 'XAG', 'XPT', 'XPD') THEN 'not_delivered'
        ELSE 'not_requested'
    END AS status,
    currency AS listed_currency, watchlist, count(_loaded_at) AS transactions,
    count(_loaded_at) FILTER (currency IS NOT NULL AND currency_code IS DISTINCT FROM currency)
        AS currency_mismatches,
    sum(abs(value_sar)) AS traded_volume_sar,
    strptime(last_day::VARCHAR, '%Y%m%d')::DATE AS last_price_date
FROM dim_asset
FULL JOIN instrument_ref USING (ticker)
LEFT JOIN (
    SELECT asset_key, max(date_key) AS last_day
    FROM fact_market_prices WHERE price IS NOT NULL GROUP BY ALL
) USING (asset_key)
LEFT JOIN valued_trades USING (ticker)
GROUP BY ALL

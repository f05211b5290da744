-- Newest price and overall change per asset.
SELECT ticker, asset_type, full_date AS latest_date, price_sar AS latest_price_sar, price_change
FROM latest_prices
JOIN dim_asset USING (ticker)
LEFT JOIN price_change_by_ticker USING (ticker)
WHERE coalesce(price_sar, price_change) IS NOT NULL

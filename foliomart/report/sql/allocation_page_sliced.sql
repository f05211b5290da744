-- The allocation page for equities in January and February 2024.
WITH kept AS (
    FROM described_trades
    WHERE transaction_date BETWEEN '2024-01-01' AND '2024-02-29' AND asset_type = 'EQUITY'
)
SELECT
    CASE grouping(asset_type, currency_code, sector, ticker)
        WHEN 7 THEN 'asset_type' WHEN 11 THEN 'currency' WHEN 13 THEN 'sector' WHEN 14 THEN 'ticker'
        ELSE 'cards'
    END AS visual,
    if(visual = 'cards', 'all', coalesce(asset_type, currency_code, sector, ticker)) AS label,
    sum(bought) AS buy_value_sar, sum(sold) AS sell_value_sar, sum(invested) AS net_invested_sar,
    sum(volume) AS traded_volume_sar, nullif(count(*), 0) AS transactions,
    sum(fees) AS transaction_fees, sum(exposure) AS exposure_sar,
    CASE WHEN visual = 'currency' THEN
        exposure_sar / (SELECT nullif(sum(exposure), 0) FROM kept)
    END AS exposure_share
FROM kept
GROUP BY GROUPING SETS ((), (asset_type), (currency_code), (sector), (ticker))

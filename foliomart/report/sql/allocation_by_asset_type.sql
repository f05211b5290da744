-- Traded volume per asset type.
SELECT asset_type, sum(volume) AS traded_volume_sar,
    sum(volume) / nullif(sum(sum(volume)) OVER (), 0) AS volume_share
FROM described_trades
WHERE volume IS NOT NULL
GROUP BY asset_type

-- Trading totals per asset.
SELECT ticker, asset_name, asset_type, sector, sum(bought) AS buy_value_sar,
    sum(sold) AS sell_value_sar, sum(invested) AS net_invested_sar, count(*) AS transactions,
    sum(fees) AS transaction_fees
FROM described_trades
GROUP BY ALL

-- The trading cards.
SELECT sum(bought) AS buy_value_sar, sum(sold) AS sell_value_sar,
    sum(invested) AS net_invested_sar, sum(volume) AS traded_volume_sar,
    nullif(count(*), 0) AS transactions, sum(fees) AS transaction_fees,
    CASE net_invested_sar < 0 WHEN true THEN '#A4262C' WHEN false THEN '#2b6136' END AS net_color
FROM described_trades

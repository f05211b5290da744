-- Net investment per sector.
SELECT sector, sum(invested) AS net_invested_sar,
    if(net_invested_sar < 0, '#A4262C', '#2b6136') AS net_color
FROM described_trades
WHERE invested IS NOT NULL
GROUP BY sector

-- Signed exposure per currency.
SELECT currency_code, sum(exposure) AS exposure_sar,
    sum(exposure) / nullif(sum(sum(exposure)) OVER (), 0) AS exposure_share,
    if(exposure_sar < 0, '#A4262C', '#2b6136') AS exposure_color
FROM described_trades
WHERE exposure IS NOT NULL
GROUP BY currency_code

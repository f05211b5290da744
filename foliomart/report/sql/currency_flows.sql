-- Purchases and sales per currency.
SELECT currency_code, sum(bought) AS buy_value_sar, sum(sold) AS sell_value_sar
FROM described_trades
WHERE invested IS NOT NULL
GROUP BY currency_code

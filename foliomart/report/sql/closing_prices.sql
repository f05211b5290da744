-- Each ticker's mean SAR price per quoted date, null where no quote has one.
SELECT ticker, full_date, avg(price_sar) AS price_sar FROM market_quotes GROUP BY ALL

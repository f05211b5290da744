-- Each client's market value per calendar day.
SELECT client_id, day AS full_date, count(*) FILTER (quantity <> 0) AS open_positions,
    count(*) FILTER (quantity <> 0 AND price_sar IS NULL) AS unpriced_positions,
    coalesce(sum(quantity * price_sar), 0) AS market_value_sar
FROM daily_holdings
GROUP BY ALL

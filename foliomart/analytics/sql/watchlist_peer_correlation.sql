-- Each asset's correlation with the mean of the others on its watchlist.
WITH watched AS (FROM daily_returns JOIN instrument_ref USING (ticker))
SELECT watchlist, ticker, count(*) AS common_days,
    if(min(r) < max(r) AND min(peers) < max(peers), corr(r, peers), NULL) AS correlation
FROM (
    SELECT watchlist, a.ticker, full_date, a.r, avg(b.r) AS peers
    FROM watched a
    JOIN watched b USING (watchlist, full_date)
    WHERE a.ticker <> b.ticker
    GROUP BY ALL
)
GROUP BY ALL
HAVING common_days >= 20

-- Covariance and correlation within watchlists.
WITH watched AS (FROM daily_returns JOIN instrument_ref USING (ticker))
SELECT watchlist, a.ticker AS ticker_a, b.ticker AS ticker_b, count(*) AS common_days,
    covar_samp(a.r, b.r) AS covariance,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM watched a
JOIN watched b USING (watchlist, full_date)
WHERE a.ticker < b.ticker
GROUP BY ALL
HAVING common_days >= 20

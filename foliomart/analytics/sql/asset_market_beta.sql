-- Each ticker's regression on SPY.
SELECT a.ticker, count(*) AS observations, regr_intercept(a.r, m.r) AS alpha,
    regr_slope(a.r, m.r) AS beta, if(min(a.r) < max(a.r), corr(a.r, m.r) ** 2, NULL) AS r_squared
FROM daily_returns a
JOIN daily_returns m USING (full_date)
WHERE m.ticker = 'SPY' AND a.ticker <> 'SPY'
GROUP BY a.ticker
HAVING observations >= 20 AND min(m.r) < max(m.r)

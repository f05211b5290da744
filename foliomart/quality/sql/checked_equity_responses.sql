-- Equity responses with their verdicts.
WITH opened AS (
    SELECT *, json_keys(doc) AS tickers, [
        coalesce(map_values(json_transform(
            json_extract(member, '/Time Series (Daily)'), '"MAP(VARCHAR, JSON)"')), [])
        FOR member IN map_values(json_transform(doc, '"MAP(VARCHAR, JSON)"'))
    ] AS series
    FROM feed_documents
    LEFT JOIN (SELECT watchlist, list(ticker) AS required FROM instrument_ref GROUP BY watchlist)
        ON watchlist = string_split(file_name, '/')[2]
    WHERE feed = 'equity'
), counted AS (
    SELECT raw, file_name, loaded_at,
        CASE WHEN doc IS NOT NULL THEN
            len([t FOR t IN coalesce(required, []) IF NOT list_contains(tickers, t)])
        END AS missing_tickers,
        len([days FOR days IN series IF len(days) = 0]) AS empty_series,
        len([
            bar FOR bar IN flatten(series) IF NOT list_has_all(
                coalesce(json_keys(bar), []),
                ['1. open', '2. high', '3. low', '4. close', '5. volume'])
        ]) AS incomplete_days
    FROM opened
)
SELECT *,
    CASE
        WHEN missing_tickers IS NULL THEN 'invalid_json'
        WHEN missing_tickers > 0 THEN 'missing_ticker'
        WHEN empty_series > 0 THEN 'no_series'
        WHEN incomplete_days > 0 THEN 'missing_field'
    END AS reason,
    reason IS NULL AS passed
FROM counted

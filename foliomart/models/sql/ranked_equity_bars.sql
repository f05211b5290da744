-- Every bar of every equity response; recency 1 is the one that counts.
WITH tickers AS (
    SELECT file_name, loaded_at,
        unnest(map_entries(json_transform(doc, '"MAP(VARCHAR, JSON)"'))) AS member
    FROM feed_documents
    WHERE feed = 'equity'
), days AS (
    SELECT member.key AS ticker, file_name, loaded_at,
        unnest(map_entries(json_transform(
            member.value -> '/Time Series (Daily)', '"MAP(VARCHAR, JSON)"'))) AS bar
    FROM tickers
    WHERE member.key <> 'Meta Data'
), texts AS (
    SELECT *, [
        regexp_extract(value, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1)
        FOR value IN json_extract_string(
            bar.value, ['/1. open', '/2. high', '/3. low', '/4. close', '/5. volume'])
    ] AS numbers
    FROM days
), bars AS (
    SELECT ticker,
        try_cast(regexp_extract(bar.key, '^\d{4}-\d\d-\d\d$') AS DATE) AS trade_date,
        try_cast(numbers[1] AS DOUBLE) AS open_price,
        try_cast(numbers[2] AS DOUBLE) AS high_price,
        try_cast(numbers[3] AS DOUBLE) AS low_price,
        try_cast(numbers[4] AS DOUBLE) AS close_price,
        try_cast(try_cast(numbers[5] AS DECIMAL(38, 0)) AS BIGINT) AS volume,
        file_name, loaded_at
    FROM texts
)
SELECT *, row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY loaded_at DESC, file_name DESC, close_price DESC, open_price DESC, high_price DESC,
        low_price DESC, volume DESC) AS recency
FROM bars

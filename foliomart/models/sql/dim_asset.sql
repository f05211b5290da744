-- Quoted and traded tickers.
SELECT md5(ticker) AS asset_key, ticker, ticker AS asset_name,
    if(ticker IN ('XAU', 'XAG', 'XPT', 'XPD'), 'METAL', 'EQUITY') AS asset_type,
    coalesce(sector, 'OTHER') AS sector
FROM (
    SELECT ticker FROM stg_equity_prices
    UNION SELECT ticker FROM ledger_transactions_raw
    UNION SELECT unnest(['XAU', 'XAG', 'XPT', 'XPD'])
)
LEFT JOIN (
    SELECT sector, unnest(members) AS ticker
    FROM (VALUES
        ('METALS', ['XAU', 'XAG', 'XPT', 'XPD']),
        ('TECHNOLOGY', ['AAPL', 'MSFT', 'GOOGL', 'IBM', 'SAP']),
        ('TELECOMMUNICATIONS', ['VOD']),
        ('CONSUMER', ['NESN.SW']),
        ('ENERGY', ['2222.SR']),
        ('ETF', ['GLD', 'SPY'])
    ) known(sector, members)
) USING (ticker)
WHERE ticker IS NOT NULL

-- Valued transactions with their ticker's latest price row; the metals feed wins a tie.
SELECT t.*, p.full_date AS price_date, p.price_sar
FROM valued_trades t
ASOF LEFT JOIN (
    FROM market_quotes
    QUALIFY row_number() OVER (
        PARTITION BY ticker, full_date ORDER BY source_name = 'Metal Market Data' DESC) = 1
) p ON t.ticker = p.ticker AND t.transaction_date >= p.full_date

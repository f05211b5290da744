-- The latest rate per date, base and target.
SELECT * FROM quoted_exchange_rates
QUALIFY row_number() OVER (
    PARTITION BY rate_date, base_currency, target_currency
    ORDER BY loaded_at DESC, file_name DESC, exchange_rate DESC, rate_timestamp DESC) = 1

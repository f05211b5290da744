-- SAR per unit of each currency and date.
WITH usable AS (
    SELECT rate_date, base_currency AS base, target_currency AS code, exchange_rate::DOUBLE AS rate
    FROM stg_exchange_rates
    WHERE exchange_rate > 0
), euro AS (
    SELECT rate_date, rate AS dollars FROM usable WHERE base = 'EUR' AND code = 'USD'
), per_dollar AS (
    SELECT rate_date, code, coalesce(
        max(rate) FILTER (base = 'USD'),
        CASE WHEN code = 'EUR' THEN 1 / max(dollars) END,
        max(rate) FILTER (base = 'EUR') / max(dollars)) AS units
    FROM (FROM usable UNION ALL BY NAME SELECT rate_date, 'EUR' AS code FROM euro)
    LEFT JOIN euro USING (rate_date)
    GROUP BY rate_date, code
)
SELECT own.rate_date, own.code AS currency_code, sar.units / own.units AS rate_to_sar
FROM per_dollar own
JOIN per_dollar sar ON sar.rate_date = own.rate_date AND sar.code = 'SAR'
WHERE rate_to_sar IS NOT NULL

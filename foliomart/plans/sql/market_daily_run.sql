-- The price fact of the accepted responses.
SELECT * FROM fact_market_prices{
    fx_rates_raw: accepted_fx_rates,
    metal_prices_raw: accepted_metal_prices,
    equity_prices_raw: accepted_equity_prices
}

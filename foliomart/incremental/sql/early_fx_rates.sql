-- The responses loaded before March 2024.
SELECT * FROM fx_rates_raw WHERE loaded_at < '2024-03-01'

-- The three data sources.
SELECT md5(source_name) AS source_key, *
FROM (VALUES
    ('Internal Ledger', 'Internal'), ('EQUITY_API', 'External'), ('Metal Market Data', 'External')
) sources(source_name, source_type)

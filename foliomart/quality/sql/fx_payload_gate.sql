-- The verdict on each exchange-rate response.
SELECT * EXCLUDE (feed, raw, unusable_quotes) FROM checked_quote_responses WHERE feed = 'fx'

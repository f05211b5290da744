-- The verdict on each metals response.
SELECT * EXCLUDE (feed, raw) FROM checked_quote_responses WHERE feed = 'metals'

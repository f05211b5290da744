-- The verdict on each equity response.
SELECT * EXCLUDE (raw) FROM checked_equity_responses

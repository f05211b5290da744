-- The metals responses that pass their gate.
SELECT * FROM checked_quote_responses WHERE passed AND feed = 'metals'

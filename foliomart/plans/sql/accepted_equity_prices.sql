-- The equity responses that pass their gate.
SELECT * FROM checked_equity_responses WHERE passed

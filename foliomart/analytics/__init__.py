"""Portfolio analytics on top of the models: positions, valuation, returns, risk and behaviour."""

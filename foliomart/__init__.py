"""Investment analytics on Spark: a trading ledger and three market feeds, reported in SAR."""

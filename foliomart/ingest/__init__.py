"""Data ingestion: land ledger batches and feed responses, then load them exactly once."""

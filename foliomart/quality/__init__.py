"""Data quality: pre-load validation, post-build tests and audits of loaded data."""

"""Scheduled jobs: warehouse builds, ledger and market runs, and the report refresh."""

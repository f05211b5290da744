"""I/O for raw tables, landing zone files and the Parquet tables that the jobs maintain."""

"""Incremental updates that match a full rebuild but rewrite only the changed weekly partitions."""

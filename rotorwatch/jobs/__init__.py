"""Batch jobs for stored tables: full loads, incremental merges and maintenance."""

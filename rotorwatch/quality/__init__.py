"""Data quality checks on the feed, audits of the cleaning step, and improved repair methods."""

-- The summary as the first load saw it.
-- using: raw_rows = early_rows
SELECT * FROM period_summary

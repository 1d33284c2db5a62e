-- The summary of a full load.
SELECT * FROM period_summary

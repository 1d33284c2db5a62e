-- The weekly summary, taken directly from the readings.
-- using: settings = settings_weekly
SELECT * FROM period_summary

-- Periods of a week.
SELECT 168 AS window_hours, 2.0 AS threshold, 'UTC' AS time_zone

-- One-hour periods.
SELECT 1 AS window_hours, 2.0 AS threshold, 'UTC' AS time_zone

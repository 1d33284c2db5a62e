-- The standard settings.
SELECT 24 AS window_hours, 2.0 AS threshold, 'UTC' AS time_zone

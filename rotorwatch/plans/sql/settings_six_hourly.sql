-- Six-hour periods and a strict threshold.
SELECT 6 AS window_hours, 3.0 AS threshold, 'UTC' AS time_zone

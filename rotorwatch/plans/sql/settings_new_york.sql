-- Five-hour periods, a lenient threshold and local time.
SELECT 5 AS window_hours, 1.5 AS threshold, 'America/New_York' AS time_zone

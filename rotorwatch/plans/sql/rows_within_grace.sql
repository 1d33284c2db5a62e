-- The raw rows that arrived before their day closed.
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output_mw, source_file
FROM keyed_rows
WHERE received_at < event_date + INTERVAL 72 HOUR

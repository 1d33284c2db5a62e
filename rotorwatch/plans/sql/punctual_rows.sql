-- The raw rows that arrived within 48 hours.
SELECT "timestamp", turbine_id, wind_speed, wind_direction, power_output_mw, source_file
FROM keyed_rows
WHERE received_at <= event_ts + INTERVAL 48 HOUR

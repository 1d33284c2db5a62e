-- The preferred copy of each reading.
SELECT turbine_id, event_ts, wind_speed, wind_direction, power_output_mw, source_file
FROM keyed_rows
WHERE copy_place = 1

-- The first arrivals as delivered.
SELECT turbine_id, event_ts, wind_speed, wind_direction, power_output_mw, source_file, received_at
FROM first_arrivals

-- The cleaned readings, filled with exact medians.
SELECT
    turbine_id,
    event_ts,
    if(speed_ok, wind_speed, median_speed) AS wind_speed,
    if(direction_ok, wind_direction, median_direction) AS wind_direction,
    power_output_mw,
    event_date
FROM cleaned_rows
JOIN exact_wind_medians USING (turbine_id)

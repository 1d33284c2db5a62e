-- The later first arrivals, filled from the history's medians.
SELECT
    turbine_id,
    event_ts,
    if(speed_ok, wind_speed, median_speed) AS wind_speed,
    if(direction_ok, wind_direction, median_direction) AS wind_direction,
    power_output_mw,
    NOT (speed_ok AND direction_ok) AS was_filled
FROM first_arrivals
LEFT JOIN history_medians USING (turbine_id)
WHERE received_at >= '2025-10-14' AND power_ok AND (NOT was_filled OR median_speed IS NOT NULL)

-- Each turbine's lower middle wind values, which the sketches approximate.
SELECT
    turbine_id,
    count(*) FILTER (speed_ok) AS speed_count,
    count(*) FILTER (direction_ok) AS direction_count,
    quantile_disc(wind_speed, 0.5) FILTER (speed_ok) AS median_speed,
    quantile_disc(wind_direction, 0.5) FILTER (direction_ok) AS median_direction
FROM cleaned_rows
GROUP BY ALL

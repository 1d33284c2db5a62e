-- Wind and power per site and 30-degree sector.
SELECT
    site_id,
    (floor((wind_direction + 15) / 30) % 12)::INTEGER AS sector,
    count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS site_share,
    avg(wind_speed) AS avg_speed,
    max(wind_speed) AS max_speed,
    avg(power_output_mw) AS avg_power_mw
FROM cleaned_rows
JOIN turbines USING (turbine_id)
WHERE speed_ok AND direction_ok AND site_id IS NOT NULL
GROUP BY site_id, sector

-- The wind speeds to which each site's distribution is fitted.
SELECT site_id, list(wind_speed) AS speeds
FROM cleaned_rows
JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL AND speed_ok AND wind_speed > 0
GROUP BY site_id

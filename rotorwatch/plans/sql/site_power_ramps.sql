-- The steep hourly changes among turbines that reported in both hours.
SELECT
    site_id,
    now.hour_start,
    count(*) AS turbine_count,
    sum(was.mw) AS previous_mw,
    sum(now.mw) AS power_mw,
    sum(rated_mw) AS capacity_mw,
    (power_mw - previous_mw) / capacity_mw AS ramp_share
FROM hourly_means now
JOIN hourly_means was
    ON was.turbine_id = now.turbine_id AND was.hour_start = now.hour_start - INTERVAL 1 HOUR
JOIN rated_turbines t ON t.turbine_id = now.turbine_id
WHERE site_id IS NOT NULL
GROUP BY site_id, now.hour_start
HAVING round(abs(ramp_share), 9) > 0.3

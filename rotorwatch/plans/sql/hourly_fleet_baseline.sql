-- The fleet's level, spread and flags per hour.
-- using: settings = settings_hourly
SELECT
    period_start,
    count(*) AS turbine_count,
    sum(reading_count)::BIGINT AS reading_count,
    avg(avg_power_mw) AS fleet_avg_power_mw,
    stddev_samp(avg_power_mw) AS fleet_stddev_mw,
    count(*) FILTER (z_score > 2) AS flagged_high,
    count(*) FILTER (z_score < -2) AS flagged_low
FROM fleet_anomaly_flags
GROUP BY ALL

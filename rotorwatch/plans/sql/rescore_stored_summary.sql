-- Fleet scores of six-hour periods at threshold 3.
-- using: settings = settings_six_hourly
SELECT
    turbine_id, period_start, period_end, avg_power_mw,
    fleet_avg_power_mw, fleet_stddev_mw, z_score, is_anomaly
FROM fleet_anomaly_flags

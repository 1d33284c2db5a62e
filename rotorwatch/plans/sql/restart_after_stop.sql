-- The summary of an uninterrupted load, with its counts and flags.
SELECT
    * EXCLUDE (fleet_avg_power_mw, fleet_stddev_mw, z_score, is_anomaly),
    reading_count AS cleaned_rows,
    is_anomaly
FROM fleet_anomaly_flags

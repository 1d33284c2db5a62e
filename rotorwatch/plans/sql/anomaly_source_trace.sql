-- The readings of each flagged day, by file.
SELECT
    c.turbine_id, period_start, source_file, z_score,
    count(*) AS reading_count,
    min(power_output_mw) AS min_power_mw,
    max(power_output_mw) AS max_power_mw,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts
FROM cleaned_rows c
JOIN fleet_anomaly_flags f ON f.turbine_id = c.turbine_id AND period_date = event_date
WHERE is_anomaly
GROUP BY ALL

-- Power statistics over the four 24-hour windows that hold each reading.
SELECT
    turbine_id,
    window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    min(power_output_mw) AS min_power_mw,
    max(power_output_mw) AS max_power_mw,
    avg(power_output_mw) AS avg_power_mw,
    stddev_samp(power_output_mw) AS power_stddev_mw,
    count(*) AS reading_count
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 6 HOUR, event_ts) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM cleaned_rows
)
GROUP BY ALL

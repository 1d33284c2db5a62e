-- The power values whose weekly percentiles the digests estimate.
SELECT
    site_id,
    time_bucket(INTERVAL 168 HOUR, event_ts, TIMESTAMP '1970-01-01') AS period_start,
    power_output_mw
FROM cleaned_rows
JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL

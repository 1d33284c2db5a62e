-- Hourly summaries before the cut-off, and single readings from it on.
SELECT
    turbine_id,
    if(event_date < '2025-10-29', date_trunc('hour', event_ts), event_ts) AS start_ts,
    if(event_date < '2025-10-29', 'hourly', 'raw') AS tier,
    count(*) AS reading_count,
    min(power_output_mw) AS min_power_mw,
    max(power_output_mw) AS max_power_mw,
    avg(power_output_mw) AS avg_power_mw
FROM cleaned_rows
GROUP BY ALL

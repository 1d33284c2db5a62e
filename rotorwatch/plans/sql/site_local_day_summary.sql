-- Power per turbine and local date.
SELECT
    turbine_id,
    timezone(coalesce(known.name, 'UTC'), timezone('UTC', event_ts))::DATE AS local_date,
    coalesce(known.name, 'UTC') AS time_zone,
    count(*) AS reading_count,
    min(power_output_mw) AS min_power_mw,
    max(power_output_mw) AS max_power_mw,
    avg(power_output_mw) AS avg_power_mw
FROM cleaned_rows
LEFT JOIN turbines USING (turbine_id)
LEFT JOIN wind_sites s USING (site_id)
LEFT JOIN pg_timezone_names() known ON known.name = s.time_zone
GROUP BY ALL

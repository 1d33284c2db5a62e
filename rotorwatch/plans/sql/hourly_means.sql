-- Each turbine's mean power per hour.
SELECT turbine_id, date_trunc('hour', event_ts) AS hour_start, avg(power_output_mw) AS mw
FROM cleaned_rows
GROUP BY ALL

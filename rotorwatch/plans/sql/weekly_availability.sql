-- The hours with wind fit to run, each with the share of those readings that show power.
SELECT
    turbine_id,
    time_bucket(INTERVAL 168 HOUR, hour_start, TIMESTAMP '1970-01-01') AS period_start,
    count(*) AS windy_hours,
    sum(running) AS running_hours,
    avg(running) AS availability
FROM (
    SELECT
        turbine_id,
        date_trunc('hour', event_ts) AS hour_start,
        avg((power_output_mw > 0)::INTEGER) AS running
    FROM cleaned_rows
    JOIN turbines USING (turbine_id)
    JOIN turbine_models USING (model_code)
    WHERE speed_ok
        AND isfinite(cut_in_speed) AND wind_speed > cut_in_speed
        AND isfinite(cut_out_speed) AND wind_speed < cut_out_speed
    GROUP BY ALL
)
GROUP BY ALL

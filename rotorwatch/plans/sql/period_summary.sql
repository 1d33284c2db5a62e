-- Power statistics per turbine and period.
SELECT
    turbine_id,
    period_start,
    period_start + to_hours((SELECT window_hours FROM settings)) AS period_end,
    min(power_output_mw) AS min_power_mw,
    max(power_output_mw) AS max_power_mw,
    avg(power_output_mw) AS avg_power_mw,
    stddev_samp(power_output_mw) AS power_stddev_mw,
    count(*) AS reading_count,
    timezone((SELECT time_zone FROM settings), timezone('UTC', period_start))::DATE AS period_date
FROM (
    SELECT
        *,
        time_bucket(to_hours((SELECT window_hours FROM settings)), event_ts, TIMESTAMP '1970-01-01')
            AS period_start
    FROM cleaned_rows
)
GROUP BY turbine_id, period_start

-- The flags among the rows that came in time, whether or not a turbine measures wind.
-- using: raw_rows = rows_within_grace
SELECT
    *,
    avg(avg_power_mw) OVER (PARTITION BY period_start) AS fleet_avg_power_mw,
    stddev_samp(avg_power_mw) OVER (PARTITION BY period_start) AS fleet_stddev_mw,
    (avg_power_mw - fleet_avg_power_mw) / nullif(fleet_stddev_mw, 0) AS z_score
FROM (
    SELECT
        turbine_id,
        event_date::TIMESTAMP AS period_start,
        event_date + INTERVAL 24 HOUR AS period_end,
        count(*) AS reading_count,
        avg(power_output_mw) AS avg_power_mw
    FROM keyed_rows
    WHERE copy_place = 1 AND power_ok
    GROUP BY ALL
)
QUALIFY abs(z_score) > 2

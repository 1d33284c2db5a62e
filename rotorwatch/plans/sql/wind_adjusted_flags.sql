-- Each day's output relative to the model's median in the same wind, scored in the fleet.
SELECT
    *,
    if(stddev_samp(performance_ratio) OVER fleet >= 1e-9,
        (performance_ratio - avg(performance_ratio) OVER fleet)
            / stddev_samp(performance_ratio) OVER fleet,
        0) AS z_score,
    abs(z_score) > 2 AS is_anomaly
FROM (
    SELECT
        turbine_id,
        event_date::TIMESTAMP AS period_start,
        count(*) AS reading_count,
        sum(power_output_mw) / sum(median_power_mw) AS performance_ratio
    FROM binned_readings
    JOIN measured_power_curve USING (model_code, bin_start)
    GROUP BY ALL
    HAVING sum(median_power_mw) > 0
)
WINDOW fleet AS (PARTITION BY period_start)

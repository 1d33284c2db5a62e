-- Each share of the fleet mean scored against the turbine's previous week.
SELECT
    *,
    (count(*) OVER past)::INTEGER AS history_days,
    avg(relative_output) OVER past AS history_mean,
    if(history_days >= 4 AND stddev_samp(relative_output) OVER past >= 0.001,
        (relative_output - history_mean) / stddev_samp(relative_output) OVER past, 0) AS z_score,
    abs(z_score) > 2 AS is_anomaly
FROM (
    SELECT turbine_id, period_start, avg_power_mw / fleet_avg_power_mw AS relative_output
    FROM fleet_anomaly_flags
    WHERE fleet_avg_power_mw > 0
)
WINDOW past AS (
    PARTITION BY turbine_id ORDER BY period_start
    RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
)

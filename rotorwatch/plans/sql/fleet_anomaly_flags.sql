-- Each summary row scored against its period's fleet.
SELECT
    *,
    if(fleet_stddev_mw > 0, (avg_power_mw - fleet_avg_power_mw) / fleet_stddev_mw, 0) AS z_score,
    abs(z_score) > (SELECT threshold FROM settings) AS is_anomaly
FROM (
    SELECT
        *,
        avg(avg_power_mw) OVER (PARTITION BY period_start) AS fleet_avg_power_mw,
        stddev_samp(avg_power_mw) OVER (PARTITION BY period_start) AS fleet_stddev_mw
    FROM period_summary
)

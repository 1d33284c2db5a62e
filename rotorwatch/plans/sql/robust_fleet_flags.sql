-- Each summary row scored by median and median absolute deviation.
SELECT
    *,
    quantile_disc(abs(avg_power_mw - fleet_median_mw), 0.5) OVER (PARTITION BY period_start)
        AS fleet_mad_mw,
    if(least(fleet_mad_mw, abs(avg_power_mw - fleet_median_mw)) < 1e-9,
        0, (avg_power_mw - fleet_median_mw) / (1.4826 * fleet_mad_mw)) AS robust_z,
    abs(robust_z) > 2 AS is_anomaly
FROM (
    SELECT
        turbine_id, period_start, avg_power_mw,
        quantile_disc(avg_power_mw, 0.5) OVER (PARTITION BY period_start) AS fleet_median_mw
    FROM period_summary
)

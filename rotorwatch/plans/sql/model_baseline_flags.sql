-- Each summary row scored among its model.
SELECT
    turbine_id, period_start, model_code, avg_power_mw,
    count(*) OVER peers AS peer_count,
    avg(avg_power_mw) OVER peers AS model_avg_power_mw,
    stddev_samp(avg_power_mw) OVER peers AS model_stddev_mw,
    if(model_stddev_mw > 0, (avg_power_mw - model_avg_power_mw) / model_stddev_mw, 0) AS z_score,
    abs(z_score) > 2 AS is_anomaly
FROM period_summary
LEFT JOIN turbines USING (turbine_id)
WINDOW peers AS (PARTITION BY period_start, model_code)

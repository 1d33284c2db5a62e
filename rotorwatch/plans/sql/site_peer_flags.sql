-- Each summary row scored against the others on its site.
SELECT
    turbine_id, period_start, site_id, avg_power_mw,
    count(*) OVER peers AS peer_count,
    avg(avg_power_mw) OVER peers AS peer_avg_power_mw,
    if(stddev_samp(avg_power_mw) OVER peers >= 0.001,
        (avg_power_mw - peer_avg_power_mw) / stddev_samp(avg_power_mw) OVER peers, 0) AS z_score,
    abs(z_score) > 2 AS is_anomaly
FROM period_summary
JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL
WINDOW peers AS (
    PARTITION BY period_start, site_id ORDER BY turbine_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)

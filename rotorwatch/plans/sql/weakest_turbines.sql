-- The three weakest turbines of each site.
SELECT
    site_id,
    (row_number()
        OVER (PARTITION BY site_id ORDER BY low_flags DESC, round(mean_z, 9), turbine_id))::INTEGER
        AS site_rank,
    turbine_id, period_count, low_flags, mean_z
FROM (
    SELECT
        turbine_id,
        count(*) AS period_count,
        count(*) FILTER (z_score < -2) AS low_flags,
        avg(z_score) AS mean_z
    FROM fleet_anomaly_flags
    GROUP BY ALL
)
JOIN turbines USING (turbine_id)
WHERE site_id IS NOT NULL
QUALIFY site_rank <= 3

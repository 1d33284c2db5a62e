-- The correlation of neighbours' hourly means.
SELECT
    turbine_a,
    turbine_b,
    distance_m,
    count(*) AS shared_hours,
    if(least(stddev_samp(a.mw), stddev_samp(b.mw)) >= 0.001, corr(a.mw, b.mw), NULL) AS correlation
FROM neighbours
JOIN hourly_means a ON a.turbine_id = turbine_a
JOIN hourly_means b ON (b.turbine_id, b.hour_start) = (turbine_b, a.hour_start)
WHERE turbine_a < turbine_b
GROUP BY ALL
HAVING shared_hours >= 24
